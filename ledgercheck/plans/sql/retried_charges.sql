SELECT f.flow_id, order_number, types_of_fee, currency_code, amount, f.add_time,
       max(earlier.add_time) AS previous_time
FROM ledger_flows f
JOIN ledger_flows earlier
  USING (customer_code, order_number, types_of_fee, currency_code, amount, flow_type)
WHERE flow_type = 1 AND earlier.add_time < f.add_time
GROUP BY ALL
HAVING previous_time >= f.add_time - INTERVAL 300 SECOND

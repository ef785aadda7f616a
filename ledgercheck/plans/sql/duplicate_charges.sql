SELECT DATE '2020-11-04' AS dtdate, customer_code, order_number, types_of_fee, flow_type,
       currency_code, amount, add_time, count(*) AS repeat_cnt
FROM ledger_flows
WHERE add_time >= TIMESTAMP '2020-10-29'
GROUP BY ALL
HAVING count(*) > 1

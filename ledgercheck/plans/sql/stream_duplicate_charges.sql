SELECT customer_code, order_number, types_of_fee, flow_type, currency_code, amount, add_time,
       count(DISTINCT flow_id) AS repeat_cnt, min(flow_id) AS first_id, max(flow_id) AS last_id
FROM ledger_flows
WHERE add_time IS NOT NULL
GROUP BY ALL
HAVING repeat_cnt > 1

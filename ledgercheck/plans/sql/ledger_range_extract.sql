SELECT customer_code, order_number, serial_number, charge_type, flow_type, add_time
FROM ledger_flows
WHERE shard = '202006' AND charge_type = 0
  AND add_time >= TIMESTAMP '2020-06-01' AND add_time < TIMESTAMP '2020-06-17'

SELECT DISTINCT customer_code, order_number, serial_number, charge_type, flow_type, add_time
FROM ledger_flows
WHERE charge_type IN (0, 2)
  AND add_time BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2020-07-10'
  AND order_number IN (SELECT order_code FROM wms_orders WHERE order_status <> 0)

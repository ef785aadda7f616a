WITH seed AS (
    SELECT order_number, strftime(add_time, '%Y%m') AS shard
    FROM ledger_flows
    WHERE charge_type IN (0, 2)
      AND add_time BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2020-07-10'
      AND order_number IN (SELECT order_code FROM wms_orders WHERE order_status <> 0)
)
SELECT DISTINCT customer_code, order_number, serial_number, charge_type, flow_type, add_time
FROM ledger_flows f
WHERE charge_type = 0
  AND (add_time::DATE = DATE '2020-07-10'
       OR add_time < TIMESTAMP '2020-07-10' AND EXISTS (
           SELECT 1 FROM seed s WHERE s.order_number = f.order_number AND s.shard = f.shard))

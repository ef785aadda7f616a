-- One pass of the recursion per daily run. A row without a time keeps an empty list going.
WITH RECURSIVE lists AS (
    SELECT DATE '2020-07-10' AS new_day, customer_code, order_number, serial_number,
           charge_type, flow_type, add_time
    FROM (
        SELECT * FROM ledger_flows
        WHERE charge_type IN (0, 2)
          AND add_time BETWEEN TIMESTAMP '2019-01-01' AND TIMESTAMP '2020-07-10'
          AND order_number IN (SELECT order_code FROM wms_orders WHERE order_status <> 0)
        UNION ALL BY NAME
        SELECT 0 AS charge_type
    )
    UNION
    SELECT run.new_day + 1, customer_code, order_number, serial_number,
           charge_type, flow_type, add_time
    FROM (SELECT DISTINCT new_day FROM lists WHERE new_day <= DATE '2020-07-16') run,
         (SELECT * FROM ledger_flows UNION ALL BY NAME SELECT 0 AS charge_type) f
    WHERE charge_type = 0
      AND (flow_id IS NULL
           OR add_time::DATE = run.new_day
           OR add_time < run.new_day AND EXISTS (
               SELECT 1 FROM lists w
               WHERE w.order_number = f.order_number AND strftime(w.add_time, '%Y%m') = f.shard))
)
SELECT * EXCLUDE (new_day) FROM lists WHERE new_day = DATE '2020-07-17' AND add_time IS NOT NULL

WITH warehouse AS (
    SELECT o.warehouse_id, o.customer_code, o.order_code, o.operation.ship_time AS ship_time,
           l.create_currency_code, sum(l.bi_amount)::DECIMAL(28, 2) AS wms_money
    FROM wms_orders o
    JOIN billing_documents d ON d.bb_refer_code = o.order_code
    JOIN billing_lines l USING (bb_id)
    WHERE o.operation.ship_time IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT w.warehouse_id, w.ship_time::DATE AS dtdate, o.shard, w.customer_code, w.order_code,
           w.create_currency_code, w.ship_time, w.wms_money,
           coalesce(sum(f.amount) FILTER (f.flow_type = 0), 0)::DECIMAL(28, 2) AS in_money,
           coalesce(sum(f.amount) FILTER (f.flow_type = 1), 0)::DECIMAL(28, 2) AS out_money
    FROM warehouse w
    JOIN ledger_orders o ON o.order_number = w.order_code
    LEFT JOIN ledger_flows f ON f.order_number = o.order_number AND f.shard = o.shard
    WHERE o.add_time >= w.ship_time::DATE - 5
      AND o.shard IN (strftime(w.ship_time, '%Y%m'), strftime(w.ship_time::DATE - 5, '%Y%m'))
    GROUP BY ALL
)
SELECT * EXCLUDE (warehouse_id) FROM compared WHERE wms_money <> out_money - in_money

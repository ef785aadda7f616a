WITH charged AS (
    SELECT DISTINCT o.warehouse_id, o.customer_code, o.order_code, d.bb_charge_time,
           l.create_currency_code
    FROM wms_orders o
    JOIN billing_documents d ON d.bb_refer_code = o.order_code
    LEFT JOIN billing_lines l USING (bb_id)
    WHERE o.operation IS NOT NULL AND d.bb_charge_time::DATE = DATE '2020-11-01'
)
SELECT DATE '2020-11-01' AS dtdate, customer_code, '订单' AS ds_code, order_code, bb_charge_time
FROM charged
WHERE NOT EXISTS (
    SELECT 1 FROM ledger_orders
    WHERE order_number = order_code
      AND shard IN ('202010', '202011') AND add_time >= TIMESTAMP '2020-10-22'
)

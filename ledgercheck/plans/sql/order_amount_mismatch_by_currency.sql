WITH warehouse AS (
    SELECT o.warehouse_id, o.customer_code, o.order_code, d.bb_charge_time,
           l.create_currency_code, sum(l.bi_amount)::DECIMAL(28, 2) AS wms_money
    FROM wms_orders o
    JOIN billing_documents d ON d.bb_refer_code = o.order_code
    JOIN billing_lines l USING (bb_id)
    WHERE o.operation IS NOT NULL AND d.bb_charge_time::DATE = DATE '2020-11-03'
    GROUP BY ALL
), ledger AS (
    SELECT o.order_number, o.currency_code,
           coalesce(sum(f.amount) FILTER (f.flow_type = 0), 0)::DECIMAL(28, 2) AS in_money,
           coalesce(sum(f.amount) FILTER (f.flow_type = 1), 0)::DECIMAL(28, 2) AS out_money
    FROM ledger_orders o
    LEFT JOIN ledger_flows f ON f.order_number = o.order_number AND f.shard = o.shard
    WHERE o.shard = '202011' AND o.add_time::DATE = DATE '2020-11-03'
    GROUP BY ALL
)
SELECT DATE '2020-11-03' AS dtdate, customer_code, '订单' AS ds_code, order_code,
       create_currency_code, bb_charge_time, wms_money, in_money, out_money
FROM warehouse JOIN ledger ON order_number = order_code AND currency_code = create_currency_code
WHERE wms_money <> out_money - in_money

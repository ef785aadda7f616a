SELECT order_number AS order_code, min(order_add_time) AS order_time
FROM ledger_orders o
WHERE shard IN ('202009', '202010') AND business_type = 'so' AND EXISTS (
    SELECT 1 FROM ledger_flows f
    WHERE f.order_number = o.order_number AND f.shard = o.shard
      AND f.add_time >= TIMESTAMP '2020-09-20'
)
GROUP BY shard, order_number

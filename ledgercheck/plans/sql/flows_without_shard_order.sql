WITH stray AS (
    SELECT order_number, shard, currency_code, count(*) AS flow_count,
           coalesce(sum(CASE flow_type WHEN 1 THEN amount WHEN 0 THEN -amount END), 0)
               ::DECIMAL(28, 2) AS net_amount
    FROM (SELECT DISTINCT * FROM ledger_flows) ANTI JOIN ledger_orders USING (order_number, shard)
    WHERE order_number IS NOT NULL
    GROUP BY ALL
)
SELECT s.*,
       coalesce(max(o.shard) FILTER (o.shard < s.shard), min(o.shard)) AS header_shard
FROM stray s LEFT JOIN ledger_orders o USING (order_number)
GROUP BY ALL

SELECT strftime(add_time, '%Y%m') AS flow_month, shard, currency_code, count(*) AS flow_count,
       coalesce(sum(CASE flow_type WHEN 1 THEN amount WHEN 0 THEN -amount END), 0)::DECIMAL(28, 2)
           AS net_amount
FROM (SELECT DISTINCT * FROM ledger_flows)
WHERE flow_month < shard
GROUP BY ALL

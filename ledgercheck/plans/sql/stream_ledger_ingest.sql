SELECT shard, flow_type, count(*) AS flow_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
       min(flow_id) AS first_id, max(flow_id) AS last_id
FROM (SELECT DISTINCT * FROM ledger_flows)
GROUP BY ALL

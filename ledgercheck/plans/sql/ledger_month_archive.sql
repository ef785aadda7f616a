SELECT shard, currency_code, count(*) AS flow_count,
       coalesce(sum(amount) FILTER (flow_type = 0), 0)::DECIMAL(28, 2) AS credit_amount,
       coalesce(sum(amount) FILTER (flow_type = 1), 0)::DECIMAL(28, 2) AS debit_amount,
       min(add_time) AS first_time, max(add_time) AS last_time
FROM (SELECT DISTINCT * FROM ledger_flows)
GROUP BY ALL

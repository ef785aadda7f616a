WITH neighbours AS (
    SELECT lag(flow_id) OVER ids AS after_id, flow_id AS before_id,
           flow_id - lag(flow_id) OVER ids - 1 AS missing_count,
           lag(shard) OVER ids AS after_shard, shard AS before_shard
    FROM (SELECT DISTINCT flow_id, shard FROM ledger_flows)
    WINDOW ids AS (ORDER BY flow_id)
)
SELECT * FROM neighbours WHERE missing_count > 0

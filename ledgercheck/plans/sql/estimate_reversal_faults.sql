WITH marked AS (
    SELECT DISTINCT * FROM ledger_flows JOIN ledger_flow_marks USING (flow_id)
), estimates AS (
    SELECT e.flow_id, e.order_number, e.currency_code, e.amount, e.add_time,
           count(r.flow_id) AS reversal_count,
           coalesce(sum(r.amount), 0)::DECIMAL(28, 2) AS reversed_amount
    FROM marked e LEFT JOIN marked r ON r.estimate_id = e.flow_id AND r.mark = 'reversal'
    WHERE e.mark = 'estimate'
    GROUP BY ALL
)
SELECT *, CASE WHEN reversal_count = 0 THEN 'not_reversed'
               WHEN reversal_count > 1 THEN 'reversed_again'
               WHEN reversed_amount IS DISTINCT FROM amount THEN 'other_amount' END AS fault
FROM estimates
WHERE fault IS NOT NULL

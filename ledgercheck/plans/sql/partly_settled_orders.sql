WITH flows AS (
    SELECT DISTINCT *, CASE flow_type WHEN 1 THEN amount WHEN 0 THEN -amount END AS net
    FROM ledger_flows
    WHERE order_number IS NOT NULL AND charge_type IN (0, 1, 2)
)
SELECT order_number, currency_code,
       coalesce(sum(net) FILTER (charge_type = 0), 0)::DECIMAL(28, 2) AS open_amount,
       coalesce(sum(net) FILTER (charge_type = 1), 0)::DECIMAL(28, 2) AS settled_amount,
       coalesce(sum(net) FILTER (charge_type = 2), 0)::DECIMAL(28, 2) AS held_amount,
       max(add_time) AS last_time
FROM flows
GROUP BY ALL
HAVING count(DISTINCT charge_type) > 1

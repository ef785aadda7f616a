WITH flows AS (
    SELECT DISTINCT *, DATE '2020-11-04' - add_time::DATE AS age,
           CASE flow_type WHEN 1 THEN amount ELSE -amount END AS net
    FROM ledger_flows
    WHERE charge_type = 0 AND flow_type IN (0, 1) AND amount IS NOT NULL
      AND add_time < TIMESTAMP '2020-11-04'
)
SELECT customer_code, currency_code,
       coalesce(sum(net) FILTER (age BETWEEN 1 AND 30), 0)::DECIMAL(28, 2) AS days_1_30,
       coalesce(sum(net) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(28, 2) AS days_31_60,
       coalesce(sum(net) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(28, 2) AS days_61_90,
       coalesce(sum(net) FILTER (age > 90), 0)::DECIMAL(28, 2) AS days_over_90,
       sum(net)::DECIMAL(28, 2) AS total, min(add_time) AS oldest_time
FROM flows
GROUP BY ALL

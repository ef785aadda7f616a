WITH debits AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, add_time) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM (SELECT DISTINCT * FROM ledger_flows)
    WHERE flow_type = 1 AND account_code IS NOT NULL AND currency_code IS NOT NULL
      AND amount IS NOT NULL AND add_time IS NOT NULL
)
SELECT account_code, currency_code, window_start, count(*) AS debit_count,
       sum(amount)::DECIMAL(28, 2) AS debit_amount
FROM debits
GROUP BY ALL
HAVING debit_count >= 8

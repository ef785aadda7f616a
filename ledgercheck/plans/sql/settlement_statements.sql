WITH flows AS (
    SELECT DISTINCT *, date_trunc('month', add_time)::DATE AS month_start
    FROM ledger_flows
    WHERE flow_type IN (0, 1) AND account_code IS NOT NULL AND currency_code IS NOT NULL
      AND amount IS NOT NULL AND add_time IS NOT NULL
), periods AS (
    SELECT account_code, currency_code,
           CASE WHEN day(add_time) < 4 THEN (month_start - INTERVAL 1 MONTH)::DATE + 17
                WHEN day(add_time) < 18 THEN month_start + 3
                ELSE month_start + 17 END AS period_start,
           CASE WHEN day(add_time) < 4 THEN month_start + 3
                WHEN day(add_time) < 18 THEN month_start + 17
                ELSE (month_start + INTERVAL 1 MONTH)::DATE + 3 END AS period_end,
           coalesce(sum(amount) FILTER (flow_type = 0), 0)::DECIMAL(28, 2) AS credit_amount,
           coalesce(sum(amount) FILTER (flow_type = 1), 0)::DECIMAL(28, 2) AS debit_amount
    FROM flows
    GROUP BY ALL
)
SELECT account_code, currency_code, period_start, period_end,
       coalesce(sum(credit_amount - debit_amount) OVER (
           PARTITION BY account_code, currency_code ORDER BY period_start
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ), 0)::DECIMAL(28, 2) AS opening_balance,
       credit_amount, debit_amount,
       (opening_balance + credit_amount - debit_amount)::DECIMAL(28, 2) AS closing_balance
FROM periods

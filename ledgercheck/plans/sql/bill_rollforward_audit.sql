WITH kept AS (
    SELECT account_code, currency_code, period_end, bill_id, balance AS end_balance
    FROM ledger_balances
    WHERE kind = 'bill' AND examine_status = 1 AND account_code IS NOT NULL
      AND currency_code IS NOT NULL AND bill_id IS NOT NULL AND period_end IS NOT NULL
      AND balance IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY account_code, currency_code, period_end ORDER BY bill_id DESC, balance DESC
    )
), bills AS (
    SELECT *, lag(period_end) OVER history AS period_start,
           coalesce(lag(end_balance) OVER history, 0) AS previous_balance
    FROM kept
    WINDOW history AS (PARTITION BY account_code, currency_code ORDER BY period_end)
), rolled AS (
    SELECT b.account_code, b.currency_code, period_end, bill_id, previous_balance,
           coalesce(sum(CASE flow_type WHEN 0 THEN amount WHEN 1 THEN -amount END), 0)
               ::DECIMAL(28, 2) AS flow_amount,
           end_balance
    FROM bills b
    LEFT JOIN (SELECT DISTINCT * FROM ledger_flows) f
      ON f.account_code = b.account_code AND f.currency_code = b.currency_code
     AND add_time >= coalesce(period_start, TIMESTAMP '-infinity') AND add_time < period_end
    GROUP BY ALL
)
SELECT *, (previous_balance + flow_amount - end_balance)::DECIMAL(28, 2) AS dif_amount
FROM rolled
WHERE dif_amount <> 0

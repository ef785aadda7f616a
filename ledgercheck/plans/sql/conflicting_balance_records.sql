SELECT account_code, currency_code, kind, CASE WHEN kind = 'bill' THEN period_end END AS period_end,
       count(balance) AS record_count, min(balance) AS lowest_balance,
       max(balance) AS highest_balance
FROM ledger_balances
WHERE account_code IS NOT NULL AND currency_code IS NOT NULL
  AND (kind = 'current'
       OR kind = 'bill' AND examine_status = 1 AND bill_id IS NOT NULL AND period_end IS NOT NULL)
GROUP BY ALL
HAVING count(DISTINCT balance) > 1

WITH latest AS (
    SELECT account_code, max(bill_id) AS bill_id
    FROM ledger_balances WHERE kind = 'bill' AND examine_status = 1 GROUP BY ALL
), pairs AS (
    SELECT b.account_code, b.currency_code, latest.bill_id,
           coalesce(max(b.balance) FILTER (kind = 'bill'), 0) AS end_balance,
           coalesce(max(b.balance) FILTER (kind = 'current'), 0) AS balance
    FROM ledger_balances b LEFT JOIN latest USING (account_code)
    WHERE b.account_code IS NOT NULL AND b.currency_code IS NOT NULL
      AND (kind = 'current' OR kind = 'bill' AND examine_status = 1 AND b.bill_id = latest.bill_id)
    GROUP BY ALL
)
SELECT *, (end_balance::DECIMAL(28, 2) - balance)::DECIMAL(28, 2) AS dif_amount
FROM pairs p
WHERE end_balance <> balance AND NOT EXISTS (
    SELECT 1 FROM ledger_flows f
    WHERE f.account_code = p.account_code AND f.currency_code = p.currency_code
      AND add_time >= TIMESTAMP '2020-10-18' AND add_time < TIMESTAMP '2020-11-04'
)

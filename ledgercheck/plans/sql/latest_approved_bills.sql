SELECT account_code, currency_code, bill_id, max(balance) AS end_balance
FROM (
    SELECT * FROM ledger_balances WHERE kind = 'bill' AND examine_status = 1
    QUALIFY bill_id = max(bill_id) OVER (PARTITION BY account_code)
)
GROUP BY ALL

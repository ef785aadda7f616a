WITH RECURSIVE links AS (
    SELECT DISTINCT account_code, customer_code FROM ledger_flows
    WHERE account_code IS NOT NULL AND customer_code IS NOT NULL
), reach(account_code, other) AS (
    SELECT account_code, account_code FROM links
    UNION
    SELECT b.account_code, reach.other
    FROM reach
    JOIN links a USING (account_code)
    JOIN links b ON b.customer_code = a.customer_code
    WHERE reach.other < b.account_code
), groups AS (
    SELECT account_code, min(other) AS group_code FROM reach GROUP BY ALL
), sizes AS (
    SELECT group_code, count(DISTINCT account_code) AS account_count,
           count(DISTINCT customer_code) AS customer_count
    FROM groups JOIN links USING (account_code) GROUP BY ALL
)
SELECT account_code, group_code, account_count, customer_count
FROM groups JOIN sizes USING (group_code)

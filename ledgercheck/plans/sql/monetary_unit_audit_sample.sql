WITH debits AS (
    SELECT flow_id, currency_code, order_number, amount,
           sum(amount) OVER (PARTITION BY currency_code ORDER BY flow_id)::DECIMAL(28, 2)
               AS cumulative
    FROM (SELECT DISTINCT * FROM ledger_flows)
    WHERE flow_type = 1 AND amount > 0 AND currency_code IS NOT NULL
)
SELECT *, (((cumulative + 500) * 100)::HUGEINT // 100000
           - ((cumulative - amount + 500) * 100)::HUGEINT // 100000)::BIGINT AS hits
FROM debits
WHERE hits > 0

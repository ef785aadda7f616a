WITH stretches AS (
    SELECT flow_id, account_code, currency_code, flow_type, amount,
           sum(amount) OVER (
               PARTITION BY account_code, currency_code, flow_type ORDER BY add_time, flow_id
           ) AS reach
    FROM (SELECT DISTINCT * FROM ledger_flows)
    WHERE amount > 0 AND account_code IS NOT NULL AND currency_code IS NOT NULL
      AND add_time IS NOT NULL
), paid AS (
    SELECT d.flow_id AS debit_id, c.flow_id AS credit_id, account_code, currency_code,
           (least(d.reach, c.reach) - greatest(d.reach - d.amount, c.reach - c.amount))
               ::DECIMAL(18, 2) AS allocated
    FROM stretches d JOIN stretches c USING (account_code, currency_code)
    WHERE d.flow_type = 1 AND c.flow_type = 0
      AND c.reach > d.reach - d.amount AND d.reach > c.reach - c.amount
)
SELECT * FROM paid
UNION ALL
SELECT flow_id, NULL, d.account_code, d.currency_code,
       (amount - coalesce(sum(allocated), 0))::DECIMAL(18, 2) AS rest
FROM stretches d LEFT JOIN paid ON debit_id = flow_id
WHERE flow_type = 1
GROUP BY flow_id, d.account_code, d.currency_code, amount
HAVING rest > 0

WITH changes AS (
    SELECT account_code, currency_code, add_time::DATE AS day,
           sum(CASE flow_type WHEN 0 THEN amount ELSE -amount END) AS change
    FROM (SELECT DISTINCT * FROM ledger_flows)
    WHERE flow_type IN (0, 1) AND account_code IS NOT NULL AND currency_code IS NOT NULL
      AND amount IS NOT NULL AND add_time < TIMESTAMP '2020-11-04'
    GROUP BY ALL
), calendar AS (
    SELECT account_code, currency_code,
           unnest(generate_series(min(day), DATE '2020-11-03', INTERVAL 1 DAY))::DATE AS day
    FROM changes GROUP BY account_code, currency_code
), overdrawn AS (
    SELECT account_code, currency_code, day,
           sum(change) OVER (PARTITION BY account_code, currency_code ORDER BY day) AS balance
    FROM calendar LEFT JOIN changes USING (account_code, currency_code, day)
    QUALIFY balance < 0
), spells AS (
    SELECT *, day - row_number() OVER (PARTITION BY account_code, currency_code ORDER BY day)::INT
               AS spell
    FROM overdrawn
)
SELECT account_code, currency_code, min(day) AS first_day, max(day) AS last_day,
       count(*)::INT AS days, min(balance)::DECIMAL(28, 2) AS lowest_balance,
       max(day) = DATE '2020-11-03' AS ongoing
FROM spells
GROUP BY account_code, currency_code, spell

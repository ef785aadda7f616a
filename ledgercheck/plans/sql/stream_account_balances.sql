SELECT account_code, currency_code,
       sum(CASE flow_type WHEN 0 THEN amount ELSE -amount END)::DECIMAL(28, 2) AS balance,
       count(*) AS flow_count, max(add_time) AS last_time
FROM (SELECT DISTINCT * FROM ledger_flows)
WHERE flow_type IN (0, 1) AND account_code IS NOT NULL AND currency_code IS NOT NULL
  AND amount IS NOT NULL
GROUP BY ALL

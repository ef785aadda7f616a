SELECT flow_id, account_code, currency_code, add_time,
       CASE flow_type WHEN 0 THEN amount ELSE -amount END AS signed_amount,
       sum(signed_amount) OVER (PARTITION BY account_code, currency_code ORDER BY add_time, flow_id)
           ::DECIMAL(28, 2) AS running_balance
FROM (SELECT DISTINCT * FROM ledger_flows)
WHERE flow_type IN (0, 1) AND account_code IS NOT NULL AND currency_code IS NOT NULL
  AND amount IS NOT NULL AND add_time IS NOT NULL

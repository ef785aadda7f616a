WITH movements AS (
    SELECT f.account_code, f.currency_code, min(f.customer_code) AS customer_code,
           coalesce(sum(CASE f.flow_type WHEN 0 THEN f.amount WHEN 1 THEN -f.amount END), 0)
               AS flow_amount
    FROM ledger_flows f
    JOIN ledger_orders o
      ON o.order_number = f.order_number AND o.shard = f.shard AND o.charge_type = 0
    WHERE (f.shard = '202010' AND f.add_time >= TIMESTAMP '2020-10-18')
       OR (f.shard = '202011' AND f.add_time < TIMESTAMP '2020-11-04')
    GROUP BY f.account_code, f.currency_code
), approved AS (
    SELECT * FROM ledger_balances WHERE kind = 'bill' AND examine_status = 1
    QUALIFY bill_id = max(bill_id) OVER (PARTITION BY account_code)
), bills AS (
    SELECT account_code, currency_code, max(balance) AS end_balance FROM approved GROUP BY ALL
)
SELECT m.account_code, m.customer_code, m.currency_code,
       m.flow_amount::DECIMAL(28, 2) AS flow_amount,
       coalesce(c.balance, 0) AS balance,
       coalesce(b.end_balance, 0) AS end_balance,
       (coalesce(b.end_balance, 0) + m.flow_amount - coalesce(c.balance, 0))::DECIMAL(28, 2)
           AS dif_amount
FROM movements m
LEFT JOIN bills b
  ON b.account_code IS NOT DISTINCT FROM m.account_code
 AND b.currency_code IS NOT DISTINCT FROM m.currency_code
LEFT JOIN ledger_balances c
  ON c.kind = 'current'
 AND c.account_code IS NOT DISTINCT FROM m.account_code
 AND c.currency_code IS NOT DISTINCT FROM m.currency_code
WHERE dif_amount <> 0

WITH cancelled AS (
    SELECT order_code FROM wms_orders
    GROUP BY order_code HAVING count(*) = count(*) FILTER (order_status = 0)
), totals AS (
    SELECT order_code, currency_code,
           coalesce(sum(amount) FILTER (flow_type = 1), 0)::DECIMAL(28, 2) AS debit_amount,
           coalesce(sum(amount) FILTER (flow_type = 0), 0)::DECIMAL(28, 2) AS credit_amount
    FROM (SELECT DISTINCT * FROM ledger_flows) JOIN cancelled ON order_number = order_code
    WHERE currency_code IS NOT NULL
    GROUP BY ALL
)
SELECT *, (debit_amount - credit_amount)::DECIMAL(28, 2) AS refund_due
FROM totals
WHERE refund_due > 0

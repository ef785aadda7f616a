WITH charges AS (
    SELECT customer_code, order_number, types_of_fee, currency_code, amount,
           count(*) FILTER (flow_type = 1) - count(DISTINCT add_time) FILTER (flow_type = 1)
               AS excess_count,
           count(*) FILTER (flow_type = 0) AS credit_count
    FROM (SELECT DISTINCT * FROM ledger_flows)
    WHERE amount > 0 AND customer_code IS NOT NULL AND order_number IS NOT NULL
      AND types_of_fee IS NOT NULL AND currency_code IS NOT NULL AND add_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, ((excess_count - credit_count) * amount)::DECIMAL(28, 2) AS refund_due
FROM charges
WHERE excess_count > credit_count

WITH first_charges AS (
    SELECT bb_refer_code AS order_number, min(bb_charge_time) AS charge_time
    FROM billing_documents WHERE bb_status = 'y' GROUP BY ALL
), fees AS (
    SELECT order_number, types_of_fee, currency_code,
           sum(amount) FILTER (flow_type = 1 AND add_time < charge_time)::DECIMAL(28, 2)
               AS estimated,
           sum(amount) FILTER (flow_type = 1 AND add_time >= charge_time)::DECIMAL(28, 2) AS actual,
           coalesce(sum(amount) FILTER (flow_type = 0), 0)::DECIMAL(28, 2) AS credited
    FROM (SELECT DISTINCT * FROM ledger_flows) JOIN first_charges USING (order_number)
    WHERE types_of_fee IS NOT NULL AND currency_code IS NOT NULL
    GROUP BY ALL
)
SELECT *, (estimated - credited)::DECIMAL(28, 2) AS refund_due
FROM fees
WHERE estimated > 0 AND actual > 0 AND refund_due > 0

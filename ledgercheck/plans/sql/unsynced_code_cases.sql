WITH codes AS (
    SELECT bb_refer_code, min(bb_charge_time) AS first_charge_time,
           min(bb_charge_time)::DATE + 3 AS due_date,
           (SELECT min(add_time) FROM ledger_orders
            WHERE order_number = bb_refer_code AND add_time < TIMESTAMP '2020-11-04')
               AS resolved_time
    FROM billing_documents
    WHERE bb_status = 'y' AND bb_refer_code IS NOT NULL
    GROUP BY bb_refer_code
)
SELECT *, CASE WHEN resolved_time IS NULL THEN 'open' ELSE 'resolved' END AS status
FROM codes
WHERE due_date <= DATE '2020-11-04' AND (resolved_time IS NULL OR resolved_time >= due_date)

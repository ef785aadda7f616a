WITH returns AS (
    SELECT strftime(asro_add_time, '%Y%m') AS month, s.label AS return_status,
           EXISTS (SELECT 1 FROM billing_documents
                   WHERE bb_refer_code = asro_code AND ds_code = 'as' AND bb_status = 'y')
               AS billed,
           EXISTS (SELECT 1 FROM ledger_orders
                   WHERE order_number = asro_code AND business_type = 'as') AS posted
    FROM return_orders
    LEFT JOIN wms_labels s ON s.kind = 'return_status' AND s.code = asro_status::VARCHAR
)
SELECT month, return_status, count(*) AS return_count,
       count(*) FILTER (billed AND posted) AS billed_and_posted,
       count(*) FILTER (billed AND NOT posted) AS billed_only,
       count(*) FILTER (posted AND NOT billed) AS posted_only,
       count(*) FILTER (NOT billed AND NOT posted) AS neither
FROM returns
GROUP BY ALL

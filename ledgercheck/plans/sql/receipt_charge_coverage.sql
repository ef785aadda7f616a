WITH reserved AS (
    SELECT receiving_code, unnest(reservations).reservation_number AS reservation_number
    FROM inbound_receipts
), hits AS (
    SELECT bb_id, storage_charge.reference_code AS receiving_code
    FROM billing_documents WHERE bb_status = 'y' AND storage_charge.wsc_type IN (1, 3)
    UNION
    SELECT bb_id, receiving_code
    FROM billing_documents JOIN reserved ON reservation_number = storage_charge.reference_code
    WHERE bb_status = 'y' AND storage_charge.wsc_type = 2
), receipts AS (
    SELECT receiving_code, warehouse_code, strftime(first_sign_time, '%Y%m') AS month,
           count(bb_id) AS charges
    FROM inbound_receipts LEFT JOIN hits USING (receiving_code)
    GROUP BY ALL
)
SELECT warehouse_code, month, count(*) AS receipt_count,
       count(*) FILTER (charges = 0) AS uncharged,
       count(*) FILTER (charges = 1) AS charged_once,
       count(*) FILTER (charges > 1) AS charged_more
FROM receipts
GROUP BY ALL

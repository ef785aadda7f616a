WITH reserved AS (
    SELECT receiving_code, unnest(reservations).reservation_number AS reservation_number
    FROM inbound_receipts
), hits AS (
    SELECT bb_id, storage_charge.wsc_type, storage_charge.reference_code AS receiving_code
    FROM billing_documents WHERE bb_status = 'y' AND storage_charge.wsc_type IN (1, 3)
    UNION
    SELECT bb_id, 2, receiving_code
    FROM billing_documents JOIN reserved ON reservation_number = storage_charge.reference_code
    WHERE bb_status = 'y' AND storage_charge.wsc_type = 2
)
SELECT receiving_code, customer_code,
       count(*) FILTER (wsc_type = 1) AS type1_count,
       count(*) FILTER (wsc_type = 2) AS type2_count,
       count(*) FILTER (wsc_type = 3) AS type3_count
FROM inbound_receipts JOIN hits USING (receiving_code)
GROUP BY ALL
HAVING type1_count > 1 OR type3_count > 1 OR (type1_count > 0 AND type2_count > 0)

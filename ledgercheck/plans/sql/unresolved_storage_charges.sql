WITH charges AS (
    SELECT bb_id, unnest(storage_charge) FROM billing_documents WHERE storage_charge IS NOT NULL
), reserved AS (
    SELECT unnest(reservations).reservation_number AS reservation_number FROM inbound_receipts
), judged AS (
    SELECT *,
           CASE WHEN coalesce(wsc_type, 0) NOT IN (1, 2, 3) THEN 'unknown_type'
                WHEN reference_code IS NULL THEN 'no_reference'
                WHEN wsc_type <> 2 AND NOT EXISTS (
                    SELECT 1 FROM inbound_receipts WHERE receiving_code = reference_code
                ) THEN 'unknown_receipt'
                WHEN wsc_type = 2 AND NOT EXISTS (
                    SELECT 1 FROM reserved WHERE reservation_number = reference_code
                ) THEN 'unknown_reservation'
           END AS reason
    FROM charges
)
SELECT * FROM judged WHERE reason IS NOT NULL

WITH RECURSIVE links AS (
    SELECT DISTINCT receiving_code, unnest(reservations).reservation_number AS reservation_number
    FROM inbound_receipts
), reach(receiving_code, other) AS (
    SELECT receiving_code, receiving_code FROM inbound_receipts
    UNION
    SELECT b.receiving_code, reach.other
    FROM reach
    JOIN links a USING (receiving_code)
    JOIN links b ON b.reservation_number = a.reservation_number
    WHERE reach.other < b.receiving_code
), groups AS (
    SELECT receiving_code, min(other) AS group_code FROM reach GROUP BY ALL
), hits AS (
    SELECT bb_id, storage_charge.reference_code AS receiving_code
    FROM billing_documents WHERE bb_status = 'y' AND storage_charge.wsc_type IN (1, 3)
    UNION
    SELECT bb_id, receiving_code
    FROM billing_documents JOIN links ON reservation_number = storage_charge.reference_code
    WHERE bb_status = 'y' AND storage_charge.wsc_type = 2
), sizes AS (
    SELECT group_code, count(DISTINCT receiving_code) AS receipt_count,
           count(DISTINCT bb_id) AS charge_count
    FROM groups LEFT JOIN hits USING (receiving_code) GROUP BY ALL
)
SELECT receiving_code, group_code, receipt_count, charge_count
FROM groups JOIN sizes USING (group_code)

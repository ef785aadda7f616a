WITH lines AS (
    SELECT *, unnest(CASE WHEN len(reservations) > 0 THEN reservations ELSE [NULL] END) AS r
    FROM inbound_receipts
), hits AS (
    SELECT storage_charge.reference_code AS receiving_code
    FROM billing_documents WHERE storage_charge.wsc_type IN (1, 3)
    UNION
    SELECT receiving_code
    FROM billing_documents JOIN lines ON r.reservation_number = storage_charge.reference_code
    WHERE storage_charge.wsc_type = 2
)
SELECT receiving_code, r.reservation_number, r.is_fight, r.cabinet_type, receiving_status,
       receiving_type, wp_code, warehouse_code, customer_code, receiving_shipping_type,
       container_number, tracking_number, first_sign_time, deliveried_time, shelved_time,
       actual_ship_mode
FROM lines ANTI JOIN hits USING (receiving_code)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16
HAVING count(*) = 1

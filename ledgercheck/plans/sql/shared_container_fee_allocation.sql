WITH totals AS (
    SELECT bb_id, create_currency_code, storage_charge.reference_code AS reservation_number,
           sum(bi_amount)::DECIMAL(28, 2) AS total
    FROM billing_documents JOIN billing_lines USING (bb_id)
    WHERE bb_status = 'y' AND storage_charge.wsc_type = 2
      AND bi_amount IS NOT NULL AND create_currency_code IS NOT NULL
    GROUP BY ALL
), sharers AS (
    SELECT DISTINCT receiving_code, customer_code,
           unnest(reservations).reservation_number AS reservation_number
    FROM inbound_receipts
), shares AS (
    SELECT *, (abs(total) * 100)::HUGEINT AS cents,
           count(*) OVER (PARTITION BY bb_id, create_currency_code) AS receipt_count,
           row_number() OVER (PARTITION BY bb_id, create_currency_code ORDER BY receiving_code)
               AS place
    FROM totals JOIN sharers USING (reservation_number)
)
SELECT bb_id, create_currency_code, receiving_code, customer_code, receipt_count, total,
       ((cents // receipt_count + (place <= cents % receipt_count)::INT)::DECIMAL(30, 0)
           * sign(total) * 0.01)::DECIMAL(28, 2) AS share
FROM shares

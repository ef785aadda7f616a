WITH documents AS (
    SELECT warehouse_id, ds_code, hour(bb_charge_time)::INT AS hour,
           NOT EXISTS (SELECT 1 FROM ledger_orders WHERE order_number = bb_refer_code) AS missing
    FROM billing_documents
    WHERE bb_status = 'y' AND bb_refer_code IS NOT NULL AND warehouse_id IS NOT NULL
      AND ds_code IS NOT NULL AND bb_charge_time IS NOT NULL
), overall AS (
    SELECT count(*) AS all_documents, count(*) FILTER (missing) AS all_missing FROM documents
), slices AS (
    SELECT warehouse_id, ds_code, hour, count(*) AS document_count,
           count(*) FILTER (missing) AS missing_count
    FROM documents
    GROUP BY CUBE (warehouse_id, ds_code, hour)
    HAVING grouping(warehouse_id, ds_code, hour) < 7
)
SELECT slices.*, (missing_count * all_documents) / (document_count * all_missing) AS lift
FROM slices, overall
WHERE document_count >= 20 AND all_missing > 0
  AND missing_count * all_documents >= 2 * document_count * all_missing

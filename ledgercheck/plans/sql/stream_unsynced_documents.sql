SELECT bb_id, bb_refer_code, bb_charge_time, bb_charge_time + INTERVAL 72 HOUR AS deadline
FROM billing_documents
WHERE bb_status = 'y' AND bb_refer_code IS NOT NULL AND deadline < TIMESTAMP '2020-11-04'
  AND NOT EXISTS (
      SELECT 1 FROM ledger_orders
      WHERE order_number = bb_refer_code
        AND add_time BETWEEN bb_charge_time - INTERVAL 240 HOUR
                         AND bb_charge_time + INTERVAL 72 HOUR
  )

SELECT asro_code, order_code, r.customer_code, tracking_no, sm_code, s.label AS asro_status,
       asro_add_time, min(currency_code) AS currency_code,
       sum(bi_amount)::DECIMAL(28, 2) AS bi_amount
FROM return_orders r
JOIN billing_documents d ON d.bb_refer_code = r.asro_code
JOIN billing_lines USING (bb_id)
LEFT JOIN wms_labels s ON s.kind = 'return_status' AND s.code = r.asro_status::VARCHAR
WHERE asro_add_time BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2020-01-31'
  AND bb_charge_time BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2020-01-31'
  AND ds_code = 'as'
  AND asro_code IN (
      SELECT order_number FROM ledger_orders
      WHERE shard BETWEEN '202001' AND '202009' AND business_type = 'as' AND charge_type IN (0, 2)
        AND add_time BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2020-01-31'
  )
GROUP BY ALL

SELECT return_number, order_number, tracking_number AS track_number, warehouse_code,
       order_add_time, customer_amount, total_amount, charged_amount, s.label AS return_status
FROM return_checks
LEFT JOIN return_orders
  ON asro_code = return_number AND sm_code = 'FEDEXG-RETURN'
 AND asro_add_time BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2020-09-30'
LEFT JOIN wms_labels s ON s.kind = 'return_status' AND s.code = asro_status::VARCHAR
WHERE list_name = 'charges'

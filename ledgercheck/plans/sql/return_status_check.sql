SELECT x.return_number, x.order_number AS order_number_x, x.tracking_number AS tracking_number_x,
       s.label AS return_status, y.order_number AS order_number_y,
       y.tracking_number AS tracking_number_y, y.wms_status, y.ledger_status
FROM return_checks x
LEFT JOIN return_orders r
  ON r.asro_code = x.return_number
 AND r.order_code IS NOT DISTINCT FROM x.order_number
 AND r.tracking_no IS NOT DISTINCT FROM x.tracking_number
 AND r.asro_add_time BETWEEN TIMESTAMP '2018-08-31' AND TIMESTAMP '2020-09-20'
LEFT JOIN wms_labels s ON s.kind = 'return_status' AND s.code = r.asro_status::VARCHAR
LEFT JOIN return_checks y
  ON y.list_name = 'statuses' AND y.return_number IS NOT DISTINCT FROM x.return_number
WHERE x.list_name = 'orders'

SELECT cbl_refer_code, currency_code,
       CASE WHEN cbl_type = 2 THEN cbl_value ELSE 0 END AS out_amount,
       CASE WHEN cbl_type = 3 THEN cbl_value ELSE 0 END AS in_amount
FROM balance_log
WHERE ft_code = 'FBAO'
  AND cbl_refer_code IN (SELECT order_code FROM wms_orders WHERE order_type = 10)

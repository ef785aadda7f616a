SELECT order_code, customer_code
FROM wms_orders
WHERE add_time >= TIMESTAMP '2020-10-21'
ORDER BY order_code NULLS LAST, order_id
LIMIT 10

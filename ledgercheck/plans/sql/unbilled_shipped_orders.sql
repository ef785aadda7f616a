WITH documents AS (
    SELECT * FROM billing_documents WHERE ds_code = 'so' AND bb_status = 'y'
), judged AS (
    SELECT order_id, order_code, customer_code, warehouse_id, operation.ship_time,
           CASE WHEN NOT EXISTS (SELECT 1 FROM documents WHERE bb_refer_code = order_code)
                THEN 'no_document'
                WHEN NOT EXISTS (
                    SELECT 1 FROM documents JOIN billing_lines USING (bb_id)
                    WHERE bb_refer_code = order_code AND bi_amount > 0
                ) THEN 'no_fee'
           END AS reason
    FROM wms_orders
    WHERE operation.ship_time < TIMESTAMP '2020-11-02' AND order_status <> 0
)
SELECT * FROM judged WHERE reason IS NOT NULL

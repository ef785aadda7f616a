WITH ledger AS (
    SELECT order_number, count(*) AS header_count,
           translate(rtrim(order_number, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal_code
    FROM ledger_orders ANTI JOIN billing_documents ON bb_refer_code = order_number
    GROUP BY order_number
), billing AS (
    SELECT bb_refer_code, count(*) AS document_count,
           translate(rtrim(bb_refer_code, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal_code
    FROM billing_documents
    GROUP BY bb_refer_code
)
SELECT order_number, bb_refer_code, normal_code, header_count, document_count
FROM ledger JOIN billing USING (normal_code)
WHERE normal_code <> ''

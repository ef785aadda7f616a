WITH fees AS (
    SELECT create_currency_code AS currency, strftime(bb_charge_time, '%Y%m') AS month,
           warehouse_id, ft_code, bb_id, bi_amount
    FROM billing_lines JOIN billing_documents USING (bb_id) WHERE bb_status = 'y'
)
SELECT (4 - grouping(month) - grouping(warehouse_id) - grouping(ft_code))::INT AS depth,
       currency, month, warehouse_id, ft_code, count(*) AS line_count,
       count(DISTINCT bb_id) AS document_count,
       coalesce(sum(bi_amount), 0)::DECIMAL(28, 2) AS amount
FROM fees
GROUP BY currency, ROLLUP (month, warehouse_id, ft_code)

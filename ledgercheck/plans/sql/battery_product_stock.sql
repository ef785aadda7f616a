WITH stock AS (
    SELECT *, unnest(CASE WHEN len(inventory) > 0 THEN inventory ELSE [NULL] END) AS item
    FROM wms_products
    WHERE contain_battery = 2 AND product_real_weight > 0
), totals AS (
    SELECT product_barcode, customer_code, '纯电' AS contain_battery, product_real_weight,
           product_real_height, product_real_width, product_real_length,
           sum(CASE WHEN item.customer_code = customer_code
                    THEN item.pi_sellable::BIGINT + item.pi_reserved + item.pi_unsellable
                         + item.pi_stocking END)
               OVER (PARTITION BY product_barcode, customer_code)::BIGINT AS quantity
    FROM stock
)
SELECT * FROM totals
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_barcode, customer_code
    ORDER BY product_real_weight DESC, product_real_height DESC NULLS LAST,
             product_real_width DESC NULLS LAST, product_real_length DESC NULLS LAST
)

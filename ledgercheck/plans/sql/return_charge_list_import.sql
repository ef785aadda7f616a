WITH stripped AS (
    SELECT trim(COLUMNS(*), ' ' || chr(160)) FROM return_checks WHERE list_name = 'charges'
), typed AS (
    SELECT nullif(translate(return_number, 'abcdefghijklmnopqrstuvwxyz',
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS return_number,
           CASE WHEN regexp_full_match(
                    order_add_time,
                    '(19|20)\d\d[-/]\d\d[-/]\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN try_cast(replace(order_add_time, '/', '-') AS TIMESTAMP)
           END AS order_add_time,
           CASE WHEN regexp_full_match(COLUMNS('_amount$'), '-?\d{1,16}(\.\d{1,2})?')
                THEN try_cast(COLUMNS('_amount$') AS DECIMAL(18, 2)) END
    FROM stripped
)
SELECT *, return_number IS NOT NULL AND order_add_time IS NOT NULL AND customer_amount IS NOT NULL
          AND total_amount IS NOT NULL AND charged_amount IS NOT NULL AS accepted
FROM typed

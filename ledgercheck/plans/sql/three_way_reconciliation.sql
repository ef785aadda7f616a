WITH billing AS (
    SELECT bb_refer_code AS code, create_currency_code AS currency, sum(bi_amount) AS billed
    FROM billing_lines JOIN billing_documents USING (bb_id) WHERE bb_status = 'y' GROUP BY ALL
), log AS (
    SELECT cbl_refer_code AS code, currency_code AS currency,
           sum(CASE cbl_type WHEN 2 THEN cbl_value WHEN 3 THEN -cbl_value END) AS logged
    FROM (SELECT DISTINCT * FROM balance_log) GROUP BY ALL
), ledger AS (
    SELECT order_number AS code, currency_code AS currency,
           sum(CASE flow_type WHEN 1 THEN amount WHEN 0 THEN -amount END) AS posted
    FROM (SELECT DISTINCT * FROM ledger_flows)
    WHERE types_of_fee IS DISTINCT FROM 'TOPUP' GROUP BY ALL
), totals AS (
    SELECT code, currency, coalesce(billed, 0)::DECIMAL(28, 2) AS billed,
           coalesce(logged, 0)::DECIMAL(28, 2) AS logged,
           coalesce(posted, 0)::DECIMAL(28, 2) AS posted
    FROM billing FULL JOIN log USING (code, currency) FULL JOIN ledger USING (code, currency)
)
SELECT *, CASE WHEN logged = posted THEN 'billed' WHEN billed = posted THEN 'logged'
               WHEN billed = logged THEN 'posted' ELSE 'all' END AS odd_one
FROM totals
WHERE code IS NOT NULL AND currency IS NOT NULL AND NOT (billed = logged AND logged = posted)

WITH billing AS (
    SELECT bb_refer_code AS code, create_currency_code AS currency, sum(bi_amount) AS billed
    FROM billing_lines JOIN billing_documents USING (bb_id) WHERE bb_status = 'y' GROUP BY ALL
), ledger AS (
    SELECT order_number AS code, currency_code AS currency,
           sum(CASE flow_type WHEN 1 THEN amount WHEN 0 THEN -amount END) AS posted
    FROM (SELECT DISTINCT * FROM ledger_flows)
    WHERE types_of_fee IS DISTINCT FROM 'TOPUP' GROUP BY ALL
), totals AS (
    SELECT code, currency, coalesce(billed, 0)::DECIMAL(28, 2) AS billed,
           coalesce(posted, 0)::DECIMAL(28, 2) AS posted
    FROM billing FULL JOIN ledger USING (code, currency)
)
SELECT *, (posted - billed)::DECIMAL(28, 2) AS difference
FROM totals
WHERE code IS NOT NULL AND currency IS NOT NULL AND posted <> billed

WITH entries AS (
    SELECT 'wms' AS side, bb_refer_code AS code, ft_code AS fee,
           create_currency_code AS currency, bi_amount AS charged
    FROM billing_lines JOIN billing_documents USING (bb_id) WHERE bb_status = 'y'
    UNION ALL
    SELECT 'ledger', order_number, types_of_fee, currency_code,
           CASE flow_type WHEN 1 THEN amount WHEN 0 THEN -amount END
    FROM (SELECT DISTINCT * FROM ledger_flows)
)
SELECT code, fee, currency, abs(charged) AS amount,
       coalesce(sum(sign(charged)) FILTER (side = 'wms'), 0)::BIGINT AS wms_count,
       coalesce(sum(sign(charged)) FILTER (side = 'ledger'), 0)::BIGINT AS ledger_count
FROM entries
WHERE code IS NOT NULL AND charged <> 0 AND fee IS DISTINCT FROM 'TOPUP'
GROUP BY ALL
HAVING wms_count <> ledger_count

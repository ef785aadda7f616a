WITH entries AS (
    SELECT create_currency_code AS currency, customer_code, bb_refer_code AS code,
           -bi_amount AS change
    FROM billing_lines JOIN billing_documents USING (bb_id) WHERE bb_status = 'y'
    UNION ALL
    SELECT currency_code, customer_code, order_number,
           CASE flow_type WHEN 1 THEN amount WHEN 0 THEN -amount END
    FROM (SELECT DISTINCT * FROM ledger_flows) WHERE types_of_fee IS DISTINCT FROM 'TOPUP'
), gaps AS (
    SELECT currency, customer_code, code, sum(change) AS gap
    FROM entries
    WHERE currency IS NOT NULL AND customer_code IS NOT NULL AND code IS NOT NULL
    GROUP BY ALL HAVING gap <> 0
)
SELECT currency,
       row_number() OVER (PARTITION BY currency ORDER BY sum(abs(gap)) DESC, customer_code)::INT
           AS position,
       customer_code, count(*) AS code_count,
       sum(greatest(gap, 0))::DECIMAL(28, 2) AS overcharged,
       sum(greatest(-gap, 0))::DECIMAL(28, 2) AS undercharged
FROM gaps
GROUP BY currency, customer_code
QUALIFY position <= 20

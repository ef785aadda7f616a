WITH documents AS (
    SELECT bb_id, strftime(bb_charge_time, '%Y%m') AS charge_month,
           coalesce(min(shard) FILTER (shard >= strftime(bb_charge_time, '%Y%m')), max(shard))
               AS ledger_month
    FROM billing_documents LEFT JOIN ledger_orders ON order_number = bb_refer_code
    WHERE bb_status = 'y' AND bb_charge_time IS NOT NULL
    GROUP BY ALL
)
SELECT charge_month, ledger_month, create_currency_code AS currency,
       count(DISTINCT bb_id) AS document_count,
       coalesce(sum(bi_amount), 0)::DECIMAL(28, 2) AS amount
FROM billing_lines JOIN documents USING (bb_id)
GROUP BY ALL

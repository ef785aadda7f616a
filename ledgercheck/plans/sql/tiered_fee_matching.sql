WITH entries AS (
    SELECT * FROM (
        SELECT bi_id, NULL::BIGINT AS flow_id, bb_refer_code AS code, ft_code AS fee,
               create_currency_code AS currency, bi_amount AS amount
        FROM billing_lines JOIN billing_documents USING (bb_id) WHERE bb_status = 'y'
        UNION
        SELECT NULL, flow_id, order_number, types_of_fee, currency_code, amount
        FROM ledger_flows WHERE flow_type = 1
    )
    WHERE amount > 0 AND code IS NOT NULL AND fee IS NOT NULL AND currency IS NOT NULL
), first_turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY code, fee, currency, amount, bi_id IS NULL ORDER BY bi_id, flow_id) AS turn
    FROM entries
), first_pairs AS (
    SELECT l.bi_id, f.flow_id, code, 'exact' AS outcome
    FROM first_turns l JOIN first_turns f USING (code, fee, currency, amount, turn)
    WHERE l.bi_id IS NOT NULL AND f.flow_id IS NOT NULL
), second_turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY code, fee, amount, bi_id IS NULL ORDER BY bi_id, flow_id) AS turn
    FROM entries ANTI JOIN first_pairs a USING (bi_id) ANTI JOIN first_pairs b USING (flow_id)
), second_pairs AS (
    SELECT l.bi_id, f.flow_id, code, 'other_currency' AS outcome
    FROM second_turns l JOIN second_turns f USING (code, fee, amount, turn)
    WHERE l.bi_id IS NOT NULL AND f.flow_id IS NOT NULL
), third_turns AS (
    SELECT * EXCLUDE (turn), row_number() OVER (
        PARTITION BY code, fee, currency, bi_id IS NULL ORDER BY bi_id, flow_id) AS turn
    FROM second_turns
    ANTI JOIN second_pairs a USING (bi_id) ANTI JOIN second_pairs b USING (flow_id)
), third_pairs AS (
    SELECT l.bi_id, f.flow_id, code, 'other_amount' AS outcome
    FROM third_turns l JOIN third_turns f USING (code, fee, currency, turn)
    WHERE l.bi_id IS NOT NULL AND f.flow_id IS NOT NULL
)
SELECT * FROM first_pairs
UNION ALL SELECT * FROM second_pairs
UNION ALL SELECT * FROM third_pairs
UNION ALL
SELECT bi_id, flow_id, code, CASE WHEN bi_id IS NULL THEN 'flow_only' ELSE 'line_only' END
FROM third_turns ANTI JOIN third_pairs a USING (bi_id) ANTI JOIN third_pairs b USING (flow_id)

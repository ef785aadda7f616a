WITH documents AS (
    SELECT *, unnest(CASE WHEN len(account_codes) > 0 THEN account_codes ELSE [NULL] END)
               AS account_code
    FROM billing_documents
    WHERE bb_status = 'y' AND ds_code IN ('ot', 'va')
), states AS (
    SELECT DISTINCT order_number, charge_type FROM ledger_flows WHERE shard = '202009'
)
SELECT bi_amount, bi_verify_time, bi_add_time, customer_code, bi_note, create_currency_code,
       bb_refer_code, bb_reference_no, fee.label AS ft_name_cn, creator.label AS set_user,
       verifier.label AS check_user, warehouse.label AS warehouse_desc, account_code, charge_type
FROM billing_lines
JOIN documents USING (bb_id)
LEFT JOIN wms_labels fee ON fee.kind = 'fee_type' AND fee.code = ft_code
LEFT JOIN wms_labels creator ON creator.kind = 'user' AND creator.entry_id = bi_creator_id
LEFT JOIN wms_labels verifier ON verifier.kind = 'user' AND verifier.entry_id = bi_verifier_id
LEFT JOIN wms_labels warehouse ON warehouse.kind = 'warehouse' AND warehouse.entry_id = warehouse_id
LEFT JOIN states ON order_number IS NOT DISTINCT FROM bb_refer_code
WHERE bi_create_type = 1 AND bi_status >= 2 AND strftime(bi_verify_time, '%Y%m') = '202009'

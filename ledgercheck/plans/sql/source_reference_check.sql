WITH referring AS (
    SELECT 'ledger_flows.order_number' AS link, order_number AS target FROM ledger_flows
    UNION ALL SELECT 'ledger_flows.account_code', account_code FROM ledger_flows
    UNION ALL SELECT 'billing_lines.bb_id', bb_id::VARCHAR FROM billing_lines
    UNION ALL SELECT 'billing_lines.ft_code', ft_code FROM billing_lines
    UNION ALL SELECT 'billing_documents.warehouse_id', warehouse_id::VARCHAR FROM billing_documents
    UNION ALL SELECT 'balance_log.cbl_refer_code', cbl_refer_code FROM balance_log
    UNION ALL SELECT 'return_orders.order_code', order_code FROM return_orders
), targets AS (
    SELECT 'ledger_flows.order_number' AS link, order_number AS target FROM ledger_orders
    UNION SELECT 'ledger_flows.account_code', account_code FROM ledger_balances
    UNION SELECT 'billing_lines.bb_id', bb_id::VARCHAR FROM billing_documents
    UNION SELECT 'billing_lines.ft_code', code FROM wms_labels WHERE kind = 'fee_type'
    UNION SELECT 'billing_documents.warehouse_id', entry_id::VARCHAR
          FROM wms_labels WHERE kind = 'warehouse'
    UNION SELECT 'balance_log.cbl_refer_code', bb_refer_code FROM billing_documents
    UNION SELECT 'return_orders.order_code', order_code FROM wms_orders
), links(link) AS (
    VALUES ('ledger_flows.order_number'), ('ledger_flows.account_code'), ('billing_lines.bb_id'),
           ('billing_lines.ft_code'), ('billing_documents.warehouse_id'),
           ('balance_log.cbl_refer_code'), ('return_orders.order_code')
)
SELECT links.link, count(r.link) AS row_count, count(r.link) - count(r.target) AS null_rows,
       count(r.target) FILTER (t.link IS NULL) AS orphan_rows,
       count(DISTINCT r.target) FILTER (t.link IS NULL) AS orphan_values
FROM links
LEFT JOIN referring r ON r.link = links.link
LEFT JOIN targets t ON t.link = r.link AND t.target = r.target
GROUP BY ALL

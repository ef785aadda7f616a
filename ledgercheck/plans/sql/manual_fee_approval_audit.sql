SELECT bi_creator_id, strftime(bi_add_time, '%Y%m') AS month, u.label AS user_name,
       count(*) AS line_count,
       count(*) FILTER (bi_status >= 2 AND bi_verifier_id = bi_creator_id) AS self_approved,
       count(*) FILTER (bi_status >= 2 AND bi_verifier_id IS NULL) AS no_approver,
       count(*) FILTER (bi_status >= 2 AND bi_verify_time > bi_add_time + INTERVAL 72 HOUR)
           AS approved_late
FROM billing_lines LEFT JOIN wms_labels u ON u.kind = 'user' AND u.entry_id = bi_creator_id
WHERE bi_create_type = 1
GROUP BY ALL

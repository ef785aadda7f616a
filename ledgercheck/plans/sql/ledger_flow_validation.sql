SELECT flow_id, shard,
       concat_ws(',',
           CASE WHEN coalesce(trim(account_code, ' '), '') = ''
                  OR coalesce(trim(customer_code, ' '), '') = ''
                  OR coalesce(trim(order_number, ' '), '') = '' THEN 'missing_key' END,
           CASE WHEN NOT regexp_full_match(coalesce(currency_code, ''), '[A-Z]{3}')
                THEN 'bad_currency' END,
           CASE WHEN coalesce(flow_type, -1) NOT IN (0, 1, 2)
                  OR coalesce(charge_type, -1) NOT IN (0, 1, 2) THEN 'bad_type' END,
           CASE WHEN amount IS NULL OR amount < 0 THEN 'bad_amount' END,
           CASE WHEN add_time IS NULL THEN 'missing_time' END,
           CASE WHEN strftime(add_time, '%Y%m') <> shard THEN 'wrong_shard' END
       ) AS reasons,
       count(*) AS copies
FROM ledger_flows
WHERE reasons <> ''
GROUP BY ALL

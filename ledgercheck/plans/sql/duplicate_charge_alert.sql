WITH findings AS (
    SELECT dtdate
    FROM ledger_flows
    JOIN (VALUES (DATE '2020-11-03'), (DATE '2020-11-04')) runs(dtdate) ON add_time >= dtdate - 6
    GROUP BY dtdate, customer_code, order_number, types_of_fee, flow_type, currency_code,
             amount, add_time
    HAVING count(*) > 1
)
SELECT count(*) AS duplicate_count,
       'Duplicate ledger postings found: ' || count(*) AS title,
       'See the duplicate monitor''s results from 2020-11-03 on.' AS text
FROM findings
HAVING count(*) > 0

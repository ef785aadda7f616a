WITH agreed AS (
    SELECT order_number, shard, min(currency_code) AS header_currency
    FROM ledger_orders GROUP BY ALL HAVING count(DISTINCT currency_code) = 1
)
SELECT DISTINCT flow_id, order_number, shard, currency_code, header_currency, amount
FROM ledger_flows JOIN agreed USING (order_number, shard)
WHERE currency_code <> header_currency

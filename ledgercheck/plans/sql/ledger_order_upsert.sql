SELECT order_number, shard, add_time, charge_type, business_type, currency_code,
       min(shard) OVER (PARTITION BY order_number) AS first_shard
FROM ledger_orders
WHERE order_number IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_number
    ORDER BY shard DESC, add_time DESC NULLS LAST, charge_type DESC NULLS LAST,
             business_type DESC NULLS LAST, currency_code DESC NULLS LAST
)

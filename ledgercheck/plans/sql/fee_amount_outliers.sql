WITH fees AS (
    SELECT bi_id, ft_code, create_currency_code, bi_amount FROM billing_lines WHERE bi_amount > 0
), medians AS (
    SELECT ft_code, create_currency_code,
           list_sort(list(bi_amount))[(count(*) + 1) // 2] AS median_amount
    FROM fees GROUP BY ft_code, create_currency_code HAVING count(*) >= 20
), norms AS (
    SELECT ft_code, create_currency_code, median_amount,
           list_sort(list(abs(bi_amount - median_amount)))[(count(*) + 1) // 2]::DECIMAL(18, 2)
               AS median_deviation
    FROM fees JOIN medians USING (ft_code, create_currency_code)
    GROUP BY ft_code, create_currency_code, median_amount
)
SELECT bi_id, ft_code, create_currency_code, bi_amount, median_amount, median_deviation
FROM fees JOIN norms USING (ft_code, create_currency_code)
WHERE median_deviation > 0 AND abs(bi_amount - median_amount) > 15 * median_deviation

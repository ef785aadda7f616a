WITH items AS (
    SELECT DISTINCT bb_id, ft_code FROM billing_lines
    WHERE bb_id IS NOT NULL AND ft_code IS NOT NULL
), singles AS (
    SELECT ft_code AS present_fee, count(*) AS with_present FROM items GROUP BY ALL
), pairs AS (
    SELECT a.ft_code AS present_fee, b.ft_code AS missing_fee, count(*) AS with_both
    FROM items a JOIN items b ON a.bb_id = b.bb_id AND a.ft_code <> b.ft_code GROUP BY ALL
)
SELECT bb_id, present_fee, missing_fee, with_both / with_present AS confidence
FROM pairs
JOIN singles USING (present_fee)
JOIN items i ON i.ft_code = present_fee
WHERE with_both * 200 >= (SELECT count(DISTINCT bb_id) FROM items)
  AND with_both * 5 >= with_present * 4
  AND NOT EXISTS (SELECT 1 FROM items o WHERE o.bb_id = i.bb_id AND o.ft_code = missing_fee)

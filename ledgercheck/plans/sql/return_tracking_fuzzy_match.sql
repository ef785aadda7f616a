-- One slip leaves either end of a number intact. p is the first position at which a pair differs.
WITH listed AS (
    SELECT DISTINCT tracking_number
    FROM return_checks ANTI JOIN return_orders ON tracking_no = tracking_number
    WHERE length(tracking_number) >= 8
), pairs AS (
    SELECT tracking_number, asro_code, tracking_no,
           [i FOR i IN range(1, length(tracking_number) + 2)
            IF tracking_number[i] <> tracking_no[i]][1] AS p
    FROM listed JOIN return_orders
      ON left(tracking_number, 3) = left(tracking_no, 3)
      OR right(tracking_number, 3) = right(tracking_no, 3)
)
SELECT tracking_number, asro_code, tracking_no,
       CASE WHEN length(tracking_number) = length(tracking_no) + 1
                 AND tracking_number[p + 1:] = tracking_no[p:] THEN 'extra'
            WHEN length(tracking_number) = length(tracking_no) - 1
                 AND tracking_number[p:] = tracking_no[p + 1:] THEN 'dropped'
            WHEN length(tracking_number) <> length(tracking_no) THEN NULL
            WHEN tracking_number[p + 1:] = tracking_no[p + 1:] THEN 'changed'
            WHEN tracking_number[p] = tracking_no[p + 1] AND tracking_number[p + 1] = tracking_no[p]
                 AND tracking_number[p + 2:] = tracking_no[p + 2:] THEN 'swapped'
       END AS slip
FROM pairs
WHERE slip IS NOT NULL

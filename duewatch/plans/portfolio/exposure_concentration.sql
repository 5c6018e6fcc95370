WITH ranked AS (
    SELECT customer_id, open_sum::DECIMAL(28, 4) AS balance,
           row_number() OVER largest_first AS balance_rank,
           sum(open_sum) OVER largest_first AS so_far, sum(open_sum) OVER () AS overall
    FROM positions
    WHERE open_sum > 0
    WINDOW largest_first AS (ORDER BY open_sum DESC, customer_id)
)
SELECT customer_id, balance, balance_rank, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN so_far - balance < 0.8 * overall THEN 'A'
            WHEN so_far - balance < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked

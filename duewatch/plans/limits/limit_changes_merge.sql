WITH deciding AS (
    SELECT customer_id, credit_limit, change_id
    FROM limit_changes
    WHERE effective_at >= TIMESTAMP '2021-06-30 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY effective_at DESC, change_id DESC) = 1
)
SELECT * FROM deciding WHERE credit_limit IS NOT NULL
UNION ALL
SELECT customer_id, listed_limit, NULL FROM last_limits ANTI JOIN deciding USING (customer_id)

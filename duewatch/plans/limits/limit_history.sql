WITH effective AS (
    SELECT customer_id, effective_at, change_id, nullif(credit_limit, 0) AS new_limit
    FROM limit_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_at ORDER BY change_id DESC) = 1
), starts AS (
    SELECT * FROM effective
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY effective_at)
    QUALIFY row_number() OVER timeline = 1
         OR new_limit IS DISTINCT FROM lag(new_limit) OVER timeline
)
SELECT customer_id, effective_at AS valid_from,
       lead(effective_at) OVER (PARTITION BY customer_id ORDER BY effective_at) AS valid_to,
       new_limit AS credit_limit, change_id
FROM starts

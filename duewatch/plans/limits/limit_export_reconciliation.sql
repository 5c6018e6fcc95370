WITH logged AS (
    SELECT customer_id, nullif(credit_limit, 0) AS logged_limit
    FROM limit_changes
    WHERE effective_at <= TIMESTAMP '2021-06-30 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY effective_at DESC, change_id DESC) = 1
)
SELECT customer_id, current_limit AS exported_limit, logged_limit,
       coalesce(Blocked, 0) AS blocked_if_exported,
       CASE WHEN printf('%.2f', Total_Open / logged_limit)::DOUBLE > 1.2
              OR (Oldest_Invoice > 30 AND Due_In_Percent_Of_Total > 0.3)
            THEN 1 ELSE 0 END AS blocked_if_logged
FROM last_limits FULL JOIN logged USING (customer_id) LEFT JOIN report ON KdNr = customer_id
WHERE current_limit IS DISTINCT FROM logged_limit

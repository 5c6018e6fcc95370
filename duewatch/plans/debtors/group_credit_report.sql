WITH group_sums AS (
    SELECT coalesce(o.root_id, customer_id) AS root_id,
           count(DISTINCT customer_id) AS invoiced_members,
           count(DISTINCT customer_id) FILTER (Blocked = 1) AS blocked_members,
           sum(amount)::DOUBLE AS open_sum, sum(due_amount)::DOUBLE AS due_sum,
           min(due_date) FILTER (amount > 0) AS first_due
    FROM invoices LEFT JOIN owners o USING (customer_id) JOIN report ON KdNr = customer_id
    GROUP BY 1
), group_limits AS (
    SELECT coalesce(o.root_id, customer_id) AS root_id,
           nullif(sum(listed_limit), 0)::BIGINT AS group_limit
    FROM last_limits LEFT JOIN owners o USING (customer_id)
    GROUP BY 1
)
SELECT root_id, invoiced_members, blocked_members,
       printf('%.2f', open_sum)::DOUBLE + 0.0 AS total_open,
       printf('%.2f', due_sum)::DOUBLE + 0.0 AS total_due,
       printf('%.2f', due_sum / nullif(open_sum, 0))::DOUBLE + 0.0 AS due_share,
       greatest(DATE '2021-06-30' - first_due, 0)::INT AS oldest_invoice,
       coalesce(group_limit, -10) AS credit_limit,
       coalesce(printf('%.2f', total_open / group_limit)::DOUBLE + 0.0, -10) AS exhaustion,
       CASE WHEN exhaustion > 1.2 OR (oldest_invoice > 30 AND due_share > 0.3) THEN 1 ELSE 0 END
           AS blocked
FROM group_sums LEFT JOIN group_limits USING (root_id)

WITH past_sums AS (
    SELECT month_end, customer_id, sum(remainder)::DOUBLE AS open_sum,
           coalesce(sum(remainder) FILTER (remainder > 0 AND due_date <= month_end), 0)::DOUBLE
               AS due_sum,
           min(due_date) FILTER (remainder > 0) AS first_due
    FROM month_end_invoices
    WHERE remainder <> 0 AND month_end <= DATE '2021-05-31'
    GROUP BY month_end, customer_id
), past_limits AS (
    SELECT month_end, customer_id, nullif(credit_limit, 0) AS past_limit
    FROM months JOIN limit_changes ON effective_at::DATE <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, customer_id
                               ORDER BY effective_at DESC, change_id DESC) = 1
)
SELECT customer_id AS KdNr,
       printf('%.2f', due_sum / nullif(open_sum, 0))::DOUBLE + 0.0 AS Due_In_Percent_Of_Total,
       greatest(month_end - first_due, 0)::INT AS Oldest_Invoice,
       coalesce(printf('%.2f', printf('%.2f', open_sum)::DOUBLE / past_limit)::DOUBLE + 0.0, -10)
           AS Credit_Limit_Exhaustion,
       coalesce(past_limit, -10) AS Credit_Limit,
       printf('%.2f', open_sum)::DOUBLE + 0.0 AS Total_Open,
       printf('%.2f', due_sum)::DOUBLE + 0.0 AS Total_Due,
       month_end + INTERVAL 12 HOUR AS Import_Date,
       CASE WHEN Credit_Limit_Exhaustion > 1.2
              OR (Oldest_Invoice > 30 AND Due_In_Percent_Of_Total > 0.3)
            THEN 1 ELSE 0 END AS Blocked
FROM past_sums LEFT JOIN past_limits USING (month_end, customer_id)

WITH placed AS (
    SELECT coalesce(upper(trim(country, ' ')), 'unknown') AS country,
           coalesce(segment, 'unknown') AS segment, Blocked,
           printf('%.2f', Total_Open)::DECIMAL(26, 2) AS open_amount,
           printf('%.2f', Total_Due)::DECIMAL(26, 2) AS due_amount
    FROM report LEFT JOIN debtors ON customer_id = KdNr
)
SELECT country, segment, count(*) AS customers, count(*) FILTER (Blocked = 1) AS blocked_customers,
       coalesce(sum(open_amount), 0)::DECIMAL(28, 4) AS total_open,
       coalesce(sum(due_amount), 0)::DECIMAL(28, 4) AS total_due,
       coalesce(sum(open_amount * Blocked), 0)::DECIMAL(28, 4) AS blocked_open,
       total_due::DOUBLE / nullif(total_open, 0)::DOUBLE AS due_share
FROM placed
GROUP BY CUBE (country, segment)

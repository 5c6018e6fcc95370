WITH judged AS (
    SELECT DISTINCT kdnr, import_date, blocked AS stored_blocked,
           credit_limit_exhaustion > 1.2 AS by_limit,
           coalesce(oldest_invoice > 30 AND due_in_percent_of_total > 0.3, false) AS by_arrears
    FROM report_history
)
SELECT kdnr, import_date,
       CASE WHEN by_limit AND by_arrears THEN 'both' WHEN by_limit THEN 'limit'
            WHEN by_arrears THEN 'arrears' ELSE 'none' END AS fired_rule,
       (by_limit OR by_arrears)::INT AS blocked, stored_blocked,
       blocked <> stored_blocked AS differs
FROM judged

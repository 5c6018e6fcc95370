WITH earlier AS (
    SELECT kdnr, blocked AS was_blocked, import_date AS previous_import_date
    FROM report_history
    WHERE import_date < TIMESTAMP '2021-06-30 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY kdnr ORDER BY import_date DESC) = 1
)
SELECT kdnr AS customer_id, 'C' || kdnr AS limit_key,
       CASE WHEN Blocked = 1 THEN 'blocked' ELSE 'released' END AS transition,
       previous_import_date, Total_Due AS total_due
FROM report FULL JOIN earlier USING (kdnr)
WHERE coalesce(Blocked = 1, false) <> coalesce(was_blocked = 1, false)

SELECT kdnr, import_date::DATE AS run_date, due_in_percent_of_total, oldest_invoice,
       credit_limit_exhaustion, credit_limit, total_open, total_due, import_date, blocked,
       count(*) OVER (PARTITION BY kdnr, run_date) - 1 AS rows_removed
FROM report_history
QUALIFY row_number() OVER (PARTITION BY kdnr, run_date ORDER BY import_date DESC) = 1

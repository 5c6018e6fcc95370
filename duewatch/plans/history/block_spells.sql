WITH kept AS (
    SELECT kdnr, import_date::DATE AS run_date, total_due, blocked
    FROM report_history
    QUALIFY row_number() OVER (PARTITION BY kdnr, run_date ORDER BY import_date DESC) = 1
), blocked_days AS (
    SELECT *, (SELECT min(run_date) FROM kept later
               WHERE later.kdnr = k.kdnr AND later.run_date > k.run_date AND later.blocked <> 1)
              AS released_on
    FROM kept k
    WHERE blocked = 1
)
SELECT kdnr, min(run_date) AS first_day, max(run_date) AS last_day, count(*) AS runs,
       max(total_due) AS peak_total_due, released_on
FROM blocked_days
GROUP BY kdnr, released_on

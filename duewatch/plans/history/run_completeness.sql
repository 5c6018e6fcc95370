WITH decided AS (
    SELECT kdnr, import_date::DATE AS run_date, count(*) AS row_count,
           count(DISTINCT import_date) AS decisions
    FROM report_history
    GROUP BY kdnr, run_date
), runs AS (
    SELECT run_date, count(*) AS customers, sum(row_count - decisions)::BIGINT AS repeated_rows,
           count(*) FILTER (decisions > 1) AS decided_again,
           rank() OVER (ORDER BY run_date) AS run_no
    FROM decided
    GROUP BY run_date
)
SELECT r.run_date, r.customers, r.repeated_rows, r.decided_again,
       r.customers / max(nearby.customers) AS coverage, coverage < 0.75 AS looks_stopped
FROM runs r JOIN runs nearby ON abs(nearby.run_no - r.run_no) <= 6
GROUP BY r.run_date, r.customers, r.repeated_rows, r.decided_again

WITH decisions AS (
    SELECT kdnr, import_date, blocked, 0 AS precedence FROM report_history
    UNION ALL
    SELECT KdNr, Import_Date, Blocked, 1 FROM report
)
SELECT order_id, customer_id, amount, placed_at, import_date AS decided_at,
       CASE WHEN blocked IS NULL THEN 'no_decision' WHEN blocked = 1 THEN 'held' ELSE 'passed' END
           AS outcome
FROM order_requests LEFT JOIN decisions ON kdnr = customer_id AND import_date <= placed_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY import_date DESC, precedence DESC) = 1

WITH checked AS (
    SELECT 'invoices' AS source, file_name, line_no, defect FROM invoice_lines
    UNION ALL
    SELECT 'limits', file_name, line_no, defect FROM limit_lines
), files AS (
    SELECT 'invoices' AS source, file_name FROM invoice_export
    UNION
    SELECT 'limits', file_name FROM limit_export
)
SELECT source, file_name,
       count(line_no) - count(defect) AS valid_lines,
       count(defect) AS bad_lines,
       min(line_no) FILTER (defect IS NOT NULL) AS first_bad_line,
       CASE WHEN (SELECT count(defect) FROM checked) > 0 THEN 0
            ELSE (SELECT count(*) FROM report) END AS rows_written
FROM files LEFT JOIN checked USING (source, file_name)
GROUP BY source, file_name

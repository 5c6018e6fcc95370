SELECT 'invoices' AS source, file_name, line_no, defect AS reason,
       len(fields)::INT AS field_count, line
FROM invoice_lines
WHERE defect IS NOT NULL
UNION ALL
SELECT 'limits', file_name, line_no, defect, len(fields)::INT, line
FROM limit_lines
WHERE defect IS NOT NULL

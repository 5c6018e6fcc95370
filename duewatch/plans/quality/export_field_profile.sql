WITH cells AS (
    SELECT file_name, unnest(fields) AS cell, (generate_subscripts(fields, 1) - 1)::INT AS field_no
    FROM invoice_lines
)
SELECT file_name, field_no, count(*) AS line_count, count(nullif(cell, '')) AS filled,
       count(DISTINCT nullif(cell, '')) AS distinct_values, max(length(cell))::INT AS max_length,
       count(CASE WHEN regexp_full_match(cell, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                   AND cell NOT LIKE '%.0000'
                  THEN try_strptime(cell, '%d.%m.%Y') END) AS date_values,
       count(CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(bare AS DECIMAL(18, 4)) END) AS amount_values
FROM (SELECT *, trim(replace(cell, '''', ''), ' ') AS bare FROM cells)
GROUP BY file_name, field_no

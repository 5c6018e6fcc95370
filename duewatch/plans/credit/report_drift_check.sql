WITH baseline AS (
    SELECT * FROM report_history
    WHERE import_date::DATE BETWEEN DATE '2021-06-02' AND DATE '2021-06-29'
    QUALIFY row_number() OVER (PARTITION BY kdnr ORDER BY import_date DESC) = 1
), names AS (
    SELECT * FROM (VALUES ('total_open', 1), ('total_due', 2), ('due_in_percent_of_total', 3),
                          ('oldest_invoice', 4), ('credit_limit_exhaustion', 5)) AS t(figure, place)
), observed AS (
    SELECT figure, is_new,
           [total_open, total_due, due_in_percent_of_total, oldest_invoice,
            credit_limit_exhaustion][place] AS value
    FROM (SELECT *, false AS is_new FROM baseline
          UNION ALL BY NAME SELECT *, true AS is_new FROM report), names
), sorted AS (
    SELECT figure, list(value ORDER BY value) AS usual
    FROM observed
    WHERE NOT is_new AND value IS NOT NULL
    GROUP BY figure
), cuts AS (
    SELECT DISTINCT figure, usual[(k * len(usual) + 9) // 10] AS cut FROM sorted, range(1, 10) t(k)
), binned AS (
    SELECT figure, is_new,
           if(value IS NULL, -1,
              (SELECT count(*) FROM cuts WHERE figure = o.figure AND cut < o.value)) AS bin
    FROM observed o
), counted AS (
    SELECT figure, count(*) FILTER (is_new) + 1 AS now, count(*) FILTER (NOT is_new) + 1 AS earlier
    FROM (SELECT figure, unnest(range(-1, count(cut) + 1)) AS bin
          FROM names LEFT JOIN cuts USING (figure) GROUP BY figure)
    LEFT JOIN binned USING (figure, bin)
    GROUP BY figure, bin
), drift AS (
    SELECT figure, count(*)::INT AS bins, sum((a - b) * ln(a / b)) AS psi
    FROM (SELECT figure, now / sum(now) OVER (PARTITION BY figure) AS a,
                 earlier / sum(earlier) OVER (PARTITION BY figure) AS b
          FROM counted)
    GROUP BY figure
)
SELECT *, if(EXISTS (FROM baseline) AND max(psi) OVER () > 0.25, 0, (SELECT count(*) FROM report))
          AS rows_published
FROM drift

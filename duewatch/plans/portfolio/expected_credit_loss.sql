-- The chances over ever longer times come from squaring the transition matrix 24 times.
WITH RECURSIVE states AS (
    SELECT invoice_id, month_end, remainder,
           CASE WHEN remainder > 0 THEN bucket WHEN 2 * written_off > amount THEN 'lost'
                ELSE 'settled' END AS state
    FROM month_end_invoices
), counted AS MATERIALIZED (
    SELECT a.state AS origin, b.state AS goal, count(*) AS n
    FROM states a JOIN states b
      ON b.invoice_id = a.invoice_id AND b.month_end = last_day(a.month_end + 1)
    WHERE a.remainder > 0
    GROUP BY ALL
), chances AS (
    (SELECT 0 AS squarings, origin, goal, n / sum(n) OVER (PARTITION BY origin) AS chance
     FROM counted
     UNION ALL
     SELECT 0, 'lost', 'lost', 1)
    UNION ALL
    SELECT a.squarings + 1, a.origin, b.goal, sum(a.chance * b.chance)
    FROM chances a JOIN chances b ON b.origin = a.goal
    WHERE a.squarings < 24
    GROUP BY a.squarings, a.origin, b.goal
), buckets(bucket, youngest, oldest) AS (
    VALUES ('not_due', -9999999, -1), ('0_30', 0, 30), ('31_60', 31, 60), ('61_90', 61, 90),
           ('over_90', 91, 9999999)
)
SELECT *, exposure::DOUBLE * loss_probability AS expected_loss
FROM (
    SELECT bucket,
           (SELECT coalesce(sum(n), 0) FROM counted WHERE origin = bucket)::BIGINT AS moves,
           (SELECT coalesce(sum(chance), 0) FROM chances
            WHERE squarings = 24 AND origin = bucket AND goal = 'lost') AS loss_probability,
           (SELECT coalesce(sum(amount), 0) FROM invoices
            WHERE amount > 0 AND DATE '2021-06-30' - due_date BETWEEN youngest AND oldest
           )::DECIMAL(28, 4) AS exposure
    FROM buckets
)

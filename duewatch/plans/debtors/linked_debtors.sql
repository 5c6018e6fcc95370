WITH RECURSIVE holders AS (
    SELECT customer_id, unnest(bank_accounts) AS account FROM debtors
), links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id, b.customer_id AS member
    FROM holders a JOIN holders b USING (account)
    WHERE account <> ''
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.customer_id, l.member FROM reachable r JOIN links l ON l.customer_id = r.member
)
SELECT customer_id, min(member) AS network_id, count(*) AS network_size,
       (count(*) FILTER (member = customer_id AND r.Blocked = 1))::INT AS blocked,
       count(*) FILTER (member <> customer_id AND r.Blocked = 1) AS other_blocked
FROM reachable LEFT JOIN report r ON KdNr = member
GROUP BY customer_id
HAVING network_size >= 2

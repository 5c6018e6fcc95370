WITH prepared AS (
    SELECT true AS is_payer, settlement_id AS id, replace(lower(payer_name), ' ', '') AS spelling
    FROM settled
    WHERE customer_id IS NULL
    UNION ALL
    SELECT false, customer_id, replace(lower(customer_name), ' ', '') FROM debtors
), trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY is_payer, id) AS set_size
    FROM (SELECT DISTINCT is_payer, id, substr(spelling, place, 3) AS trigram
          FROM (SELECT *, unnest(range(1, length(spelling) - 1)) AS place FROM prepared))
)
SELECT p.id AS settlement_id, d.id AS customer_id,
       count(*) / (p.set_size + d.set_size - count(*)) AS similarity
FROM trigrams p JOIN trigrams d USING (trigram)
WHERE p.is_payer AND NOT d.is_payer
GROUP BY p.id, d.id, p.set_size, d.set_size
HAVING 10 * count(*) >= 7 * (p.set_size + d.set_size - count(*))

SELECT customer_id, root_id, depth::INT AS depth, len(ring) > 1 AS cyclic,
       count(*) OVER (PARTITION BY root_id) AS group_size
FROM owners

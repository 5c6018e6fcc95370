WITH bytes AS (
    SELECT doc_id, unnest(split) AS byte, generate_subscripts(split, 1) AS place, len(split) AS n
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS split FROM documents)
), windows AS (
    SELECT *, if(place + 199 <= n, md5(string_agg(byte, '') OVER onward), NULL) AS content
    FROM bytes
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 199 FOLLOWING)
), compared AS (
    SELECT *, count(content) OVER (PARTITION BY content) > 1 AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS gone
    FROM compared
), bordered AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM judged
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM documents LEFT JOIN bordered USING (doc_id)
GROUP BY doc_id

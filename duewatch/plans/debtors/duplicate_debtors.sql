-- DuckDB's levenshtein counts bytes, so each pair is respelled in an alphabet of single bytes.
WITH spelled AS (
    SELECT customer_id, list_filter(bank_accounts, lambda account: account <> '') AS accounts,
           regexp_extract_all(replace(lower(customer_name), ' ', ''), '(?s).') AS letters
    FROM debtors
    WHERE replace(customer_name, ' ', '') <> ''
), paired AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
           a.letters AS letters_a, b.letters AS letters_b,
           list_sort(list_distinct(a.letters || b.letters)) AS alphabet,
           coalesce(list_has_any(a.accounts, b.accounts), false) AS shares_account
    FROM spelled a JOIN spelled b
      ON a.customer_id < b.customer_id AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT customer_id_a, customer_id_b,
       levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
       )::INT AS distance,
       shares_account
FROM paired
WHERE distance <= 2

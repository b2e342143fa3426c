-- DuckDB measures edits in bytes, so the characters of each pair are first replaced by one byte each.
-- uses: name_keys
WITH names AS (
    SELECT country, name_key, count(*) AS name_rows
    FROM name_keys
    WHERE country IS NOT NULL AND length(name_key) >= 8
    GROUP BY ALL
),
pairs AS (
    SELECT
        a.country, a.name_key AS key_a, b.name_key AS key_b, a.name_rows AS rows_a, b.name_rows AS rows_b,
        array_to_string(list_distinct(string_split(key_a || key_b, '')), '') AS alphabet,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS single_bytes
    FROM names a
    JOIN names b ON a.country = b.country AND a.name_key < b.name_key
    WHERE abs(length(a.name_key) - length(b.name_key)) <= 2
)
SELECT
    country,
    key_a,
    key_b,
    levenshtein(translate(key_a, alphabet, single_bytes), translate(key_b, alphabet, single_bytes))::INT AS distance,
    rows_a,
    rows_b
FROM pairs
WHERE distance <= 2

-- Each CRM row with its trimmed id and its name reduced to lower-cased letters and digits.
SELECT
    *,
    nullif(regexp_replace(customer_id, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'), '') AS id_key,
    nullif(regexp_replace(lower(customer_name), '[^\p{L}\p{Nd}]', '', 'g'), '') AS name_key
FROM customers_source

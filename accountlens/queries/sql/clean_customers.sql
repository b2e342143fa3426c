SELECT * REPLACE (
    CASE WHEN customer_name = '' THEN '' ELSE array_to_string(
        [upper(run[1]) || lower(run[2:])
         FOR run IN regexp_extract_all(customer_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')],
        ''
    ) END AS customer_name,
    CASE
        WHEN regexp_full_match(signup_date, '\s*\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?\s*')
        THEN TRY_CAST(trim(signup_date, E' \t\r\n') AS TIMESTAMP)
    END AS signup_date
)
FROM customers_source

-- uses: profile_rows
WITH options AS (
    SELECT 'region' AS filter_name, region AS option_value FROM profile_rows WHERE region IS NOT NULL
    UNION
    SELECT 'value_tier', value_tier FROM profile_rows
)
SELECT *, (row_number() OVER (PARTITION BY filter_name ORDER BY option_value))::INT AS position FROM options

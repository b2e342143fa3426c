-- Holds for exports in which no text is empty or a missing-value marker; those would come back as null.
-- uses: customer_profile
SELECT row_number() OVER (ORDER BY source_row) AS position, * EXCLUDE (source_row) FROM customer_profile

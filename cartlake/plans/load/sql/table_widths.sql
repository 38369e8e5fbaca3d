-- How many columns each source table has.
-- uses: source_columns
SELECT tabla, count(*) AS width FROM source_columns GROUP BY tabla

-- uses: export_values
SELECT tabla, column_name, column_no, count(value) AS n_values,
    CASE WHEN bool_and(is_int) THEN 'int' WHEN bool_and(is_bigint) THEN 'bigint'
        WHEN bool_and(is_double) THEN 'double' WHEN bool_and(is_date) THEN 'date'
        WHEN bool_and(is_timestamp) THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM source_columns
LEFT JOIN (SELECT * FROM export_values WHERE value IS NOT NULL) USING (tabla, column_no)
GROUP BY ALL

-- uses: origin_validate
SELECT tabla, column_name,
    CASE WHEN regexp_full_match(value, '-?\d+') THEN 'out_of_range'
        WHEN regexp_full_match(value, '-?\d+\.\d+') THEN 'fraction'
        WHEN regexp_full_match(value, '-?\d+,\d+') THEN 'decimal_comma'
        WHEN regexp_matches(value, '^\d+[-/]\d+[-/]\d+') THEN 'date'
        WHEN regexp_matches(value, '^[ \t]|[ \t]$') THEN 'padded' ELSE 'other' END AS damage,
    count(*) AS n_values, min(id_linea) AS first_line
FROM export_values JOIN source_columns USING (tabla, column_no, data_type)
WHERE id_linea IN (SELECT id_linea FROM origin_validate WHERE verdict = 'bad_number')
    AND value IS NOT NULL AND NOT CASE data_type
        WHEN 'INTEGER' THEN is_int WHEN 'BIGINT' THEN is_bigint
        WHEN 'DOUBLE' THEN is_double AND coalesce(isfinite(try_cast(value AS DOUBLE)), false)
        ELSE true END
GROUP BY ALL

-- One row per export record and column of its table, with the types that the value fits.
-- uses: source_columns, export_records
SELECT id_linea, tabla, column_no, data_type, fields[column_no] AS value,
    regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS INT) IS NOT NULL AS is_int,
    regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL AS is_bigint,
    regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') AS is_double,
    regexp_full_match(value, '\d{4}-\d\d-\d\d') AND try_cast(value AS DATE) IS NOT NULL AS is_date,
    regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND try_cast(value AS TIMESTAMP) IS NOT NULL AS is_timestamp
FROM export_records JOIN source_columns USING (tabla)

-- uses: table_widths, export_values
WITH bad_numbers AS (
    SELECT id_linea FROM export_values
    WHERE value IS NOT NULL AND NOT CASE data_type
        WHEN 'INTEGER' THEN is_int WHEN 'BIGINT' THEN is_bigint
        WHEN 'DOUBLE' THEN is_double AND coalesce(isfinite(try_cast(value AS DOUBLE)), false)
        ELSE true END
), alone AS (
    SELECT *, CASE WHEN len(fields) <> width THEN 'field_count'
        WHEN id_linea IN (FROM bad_numbers) THEN 'bad_number'
        WHEN fields[1] IS NULL THEN 'no_id' END AS fault
    FROM export_records JOIN table_widths USING (tabla)
)
SELECT id_linea, tabla, archivo,
    coalesce(fault, if(tabla <> 'carritos' AND texto <> first(texto) OVER same_id, 'conflict', 'ok'))
        AS verdict
FROM alone
WINDOW same_id AS (PARTITION BY tabla, fault, try_cast(fields[1] AS BIGINT) ORDER BY id_linea)

-- The accepted export records, and those released after their numbers were mended.
-- uses: origin_validate
WITH kept(tabla, last_kept) AS (
    VALUES ('carritos', 18), ('clientes', 10), ('articulos', 6), ('campanias', 3),
        ('formas_pago', 3), ('estados_carrito', 3), ('estados_pago', 3)
), judged AS (
    SELECT id_linea, tabla, column_no, column_no > last_kept AS is_surplus,
        value IS NOT NULL AND NOT CASE data_type
            WHEN 'INTEGER' THEN is_int WHEN 'BIGINT' THEN is_bigint
            WHEN 'DOUBLE' THEN is_double AND coalesce(isfinite(try_cast(value AS DOUBLE)), false)
            ELSE true END AS is_bad,
        CASE WHEN NOT is_bad THEN value WHEN is_surplus THEN NULL
            WHEN data_type = 'DOUBLE' AND regexp_full_match(value, '-?\d{1,308},\d+')
                THEN replace(value, ',', '.')
            WHEN column_name LIKE 'fecha%' AND regexp_full_match(value, '\d\d?/\d\d?/\d{4}')
                THEN epoch(try_strptime(value, '%d/%m/%Y'))::BIGINT::VARCHAR END AS mended
    FROM export_values JOIN source_columns USING (tabla, column_no, data_type) JOIN kept USING (tabla)
    WHERE id_linea IN (SELECT id_linea FROM origin_validate WHERE verdict = 'bad_number')
), mendable AS (
    SELECT id_linea, tabla, list(mended ORDER BY column_no) AS fields FROM judged
    GROUP BY id_linea, tabla HAVING bool_and(NOT is_bad OR is_surplus OR mended IS NOT NULL)
), accepted AS (
    SELECT tabla, fields FROM export_records
    WHERE id_linea IN (SELECT id_linea FROM origin_validate WHERE verdict = 'ok')
)
FROM accepted
UNION ALL
SELECT tabla, fields FROM mendable m
WHERE fields[1] IS NOT NULL AND (tabla = 'carritos' OR NOT EXISTS (
    FROM accepted a
    WHERE a.tabla = m.tabla AND try_cast(a.fields[1] AS BIGINT) = try_cast(m.fields[1] AS BIGINT)))
QUALIFY tabla = 'carritos'
    OR id_linea = min(id_linea) OVER (PARTITION BY tabla, try_cast(fields[1] AS BIGINT))

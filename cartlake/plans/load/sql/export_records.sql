-- The export records that hold data, each with the list of its fields.
WITH records AS (
    SELECT *, if(tabla IN ('articulos', 'campanias'),
        regexp_extract_all(texto || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        regexp_extract_all(texto || ';', '("(?:[^"\\]|\\.)*"|[^;]*);', 1)) AS written
    FROM origen_csv WHERE nro > 0 AND texto <> ''
)
SELECT * EXCLUDE (written),
    [nullif(if(f[1] = '"', replace(f[2:-2], '\"', '"'), f), '') FOR f IN written] AS fields
FROM records

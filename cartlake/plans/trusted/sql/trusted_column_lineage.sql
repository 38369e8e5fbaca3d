-- uses: source_columns, null_profile
WITH layout(turn, tabla, suffix, core, kept) AS (
    VALUES (1, 'carritos', '', 14, 18), (2, 'clientes', '_shcli', 6, 10),
        (3, 'campanias', '_shcam', 2, 3), (4, 'articulos', '_shart', 3, 6),
        (5, 'formas_pago', '_shfp', 2, 3), (6, 'estados_carrito', '_shest', 2, 3),
        (7, 'estados_pago', '_shestp', 2, 3)
), kept AS (
    SELECT turn, tabla, suffix, column_no AS place, column_name AS source_column
    FROM source_columns JOIN layout USING (tabla) JOIN null_profile USING (tabla, column_name)
    WHERE (column_no <= core OR (column_no <= kept AND NOT null_heavy))
        AND NOT (tabla = 'clientes' AND column_name IN ('email', 'localidad'))
)
SELECT (row_number() OVER (ORDER BY turn, place))::INT AS column_no,
    replace(source_column, 'fecha_unix', 'fecha')
        || if(turn > min(turn) OVER (PARTITION BY source_column), suffix, '') AS column_name,
    tabla, source_column,
    CASE source_column WHEN 'email' THEN 'email' WHEN 'provincia' THEN 'localidad' END AS filled_from
FROM kept

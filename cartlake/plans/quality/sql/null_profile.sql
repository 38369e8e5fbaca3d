WITH filled AS (
    SELECT 'carritos' AS tabla, count(*) AS n_rows, count(COLUMNS(*))
        FROM (SELECT DISTINCT * FROM carritos)
    UNION ALL BY NAME SELECT 'clientes' AS tabla, count(*) AS n_rows, count(COLUMNS(*)) FROM clientes
    UNION ALL BY NAME SELECT 'articulos' AS tabla, count(*) AS n_rows, count(COLUMNS(*))
        FROM articulos
    UNION ALL BY NAME SELECT 'campanias' AS tabla, count(*) AS n_rows, count(COLUMNS(*))
        FROM (SELECT DISTINCT * FROM campanias)
    UNION ALL BY NAME SELECT 'formas_pago' AS tabla, count(*) AS n_rows, count(COLUMNS(*))
        FROM (SELECT DISTINCT * FROM formas_pago)
    UNION ALL BY NAME SELECT 'estados_carrito' AS tabla, count(*) AS n_rows, count(COLUMNS(*))
        FROM (SELECT DISTINCT * FROM estados_carrito)
    UNION ALL BY NAME SELECT 'estados_pago' AS tabla, count(*) AS n_rows, count(COLUMNS(*))
        FROM (SELECT DISTINCT * FROM estados_pago)
)
SELECT tabla, column_name, n_rows, n_rows - n_values AS n_nulls,
    100 * n_nulls / nullif(n_rows, 0) AS null_pct,
    n_rows > 0 AND 100 * n_nulls >= 70 * n_rows AS null_heavy
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (tabla, n_rows)) INTO NAME column_name VALUE n_values)

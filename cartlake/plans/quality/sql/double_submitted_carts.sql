-- uses: tidy_carts
WITH gaps AS (
    SELECT *, fecha_unix - lag(fecha_unix) OVER (
        PARTITION BY id_cliente, id_articulo_ppal, monto ORDER BY fecha_unix, id) AS gap_seconds
    FROM tidy_carts
    WHERE id_cliente IS NOT NULL AND id_articulo_ppal IS NOT NULL AND monto IS NOT NULL
        AND fecha_unix > 0
)
SELECT id, id_cliente,
    last_value(if(gap_seconds <= 600, NULL, id) IGNORE NULLS) OVER (
        PARTITION BY id_cliente, id_articulo_ppal, monto ORDER BY fecha_unix, id) AS first_id,
    gap_seconds
FROM gaps QUALIFY gap_seconds <= 600

-- uses: flagged_carts
WITH used AS (
    FROM flagged_carts
    WHERE id_cliente IS NOT NULL AND id_articulo_ppal IS NOT NULL AND fecha_unix > 0
)
SELECT u.id, u.id_cliente, first(p.id ORDER BY p.fecha_unix, p.id) AS recovered_by,
    min(p.fecha_unix - u.fecha_unix) AS wait_seconds
FROM used u
LEFT JOIN (FROM used WHERE paid) p
    ON p.id_cliente = u.id_cliente AND p.id_articulo_ppal = u.id_articulo_ppal
    AND p.fecha_unix BETWEEN u.fecha_unix + 1 AND u.fecha_unix + 604800
WHERE NOT u.paid GROUP BY ALL

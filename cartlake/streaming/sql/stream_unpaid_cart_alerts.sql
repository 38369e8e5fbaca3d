WITH openings AS (
    SELECT *, momento_unix + 172800 AS deadline_unix FROM carritos_novedades WHERE operacion = 'I'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY momento_unix, id_novedad) = 1
)
SELECT id, id_cliente, deadline_unix, monto_dls
FROM openings o
WHERE deadline_unix < (SELECT max(momento_unix) FROM carritos_novedades) AND NOT EXISTS (
    FROM carritos_novedades c
    WHERE c.id = o.id AND c.momento_unix BETWEEN o.momento_unix AND o.deadline_unix
        AND (c.operacion = 'D' OR c.estado_pago IN (SELECT id FROM estados_pago WHERE estado = 'Pago'))
)

-- A full recount after each delivery.
-- uses: cart_versions
WITH carts AS (
    SELECT d.lote, v.* EXCLUDE (lote)
    FROM (SELECT DISTINCT lote FROM carritos_novedades) d
    JOIN cart_versions v ON v.lote IS NULL OR v.lote <= d.lote
    QUALIFY row_number() OVER (
        PARTITION BY d.lote, id ORDER BY momento_unix DESC, id_novedad DESC) = 1
)
SELECT lote, id_campania, count(*) AS paid_carts, round(sum(monto_dls), 3) AS usd
FROM carts
WHERE operacion <> 'D' AND estado_pago IN (SELECT id FROM estados_pago WHERE estado = 'Pago')
GROUP BY ALL

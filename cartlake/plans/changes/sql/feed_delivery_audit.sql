WITH changes AS (
    SELECT 'carritos_novedades' AS feed, lote, id, momento_unix, id_novedad FROM carritos_novedades
    UNION ALL
    SELECT 'clientes_novedades', lote, id, momento_unix, id_novedad FROM clientes_novedades
), judged AS (
    SELECT *, NOT EXISTS (
        FROM changes e WHERE e.feed = c.feed AND e.id = c.id AND e.lote < c.lote
            AND (e.momento_unix, e.id_novedad) > (c.momento_unix, c.id_novedad)) AS is_news
    FROM changes c
)
SELECT feed, lote, count(*) AS n_rows, count(DISTINCT id_novedad) AS changes,
    count(DISTINCT id) AS ids, ids - count(DISTINCT id) FILTER (is_news) AS stale_ids
FROM judged GROUP BY feed, lote

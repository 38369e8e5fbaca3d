WITH stays AS (
    SELECT c.id, c.momento_unix, c.id_novedad, p.estado AS state
    FROM (SELECT DISTINCT * FROM carritos_novedades WHERE operacion <> 'D') c
    LEFT JOIN (SELECT DISTINCT * FROM estados_pago) p ON p.id = c.estado_pago
    WINDOW changes AS (PARTITION BY c.id ORDER BY momento_unix, id_novedad)
    QUALIFY row_number() OVER changes = 1 OR state IS DISTINCT FROM lag(state) OVER changes
), steps AS (
    SELECT state AS from_state, lead(state) OVER cart AS to_state,
        lead(momento_unix) OVER cart - momento_unix AS waited
    FROM stays WINDOW cart AS (PARTITION BY id ORDER BY momento_unix, id_novedad)
)
SELECT from_state, to_state, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS move_share, avg(waited) AS mean_seconds
FROM steps WHERE waited IS NOT NULL GROUP BY from_state, to_state

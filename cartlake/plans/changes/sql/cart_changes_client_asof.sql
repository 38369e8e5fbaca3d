-- uses: client_states
SELECT c.id_novedad, c.id, c.id_cliente, c.momento_unix, s.id_novedad AS client_change, s.email,
    s.localidad
FROM (SELECT DISTINCT * FROM carritos_novedades WHERE operacion <> 'D') c
ASOF LEFT JOIN client_states s
    ON s.id = c.id_cliente AND c.momento_unix >= coalesce(s.momento_unix, -4294967296)

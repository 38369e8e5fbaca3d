-- uses: raw_to_trusted as wide
SELECT provincia,
    row_number() OVER (PARTITION BY provincia ORDER BY usd DESC, id_articulo_ppal) AS rank,
    id_articulo_ppal, nombre_shart, usd
FROM (
    SELECT provincia, id_articulo_ppal, nombre_shart, round(sum(monto_dls), 3) AS usd
    FROM wide WHERE estado_shestp = 'Pago' AND id_articulo_ppal IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 3

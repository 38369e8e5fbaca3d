-- uses: raw_to_trusted as wide
SELECT estado_shestp AS estado_compras, count(*) AS count,
    round(100 * count(*) / sum(count(*)) OVER (), 3) AS porcentaje
FROM wide GROUP BY estado_shestp

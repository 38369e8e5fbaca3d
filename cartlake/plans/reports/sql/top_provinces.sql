-- uses: raw_to_trusted as wide
SELECT provincia, round(sum(monto_dls), 3) AS usd
FROM wide GROUP BY provincia ORDER BY usd DESC, provincia LIMIT 10

-- uses: raw_to_trusted as wide
SELECT campania, round(sum(monto_dls), 3) AS monto_por_campania
FROM wide WHERE estado_shestp = 'Pago'
GROUP BY campania ORDER BY monto_por_campania DESC, campania LIMIT 10

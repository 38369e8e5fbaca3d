-- uses: raw_to_trusted as wide
SELECT provincia, campania, count(*) AS paid_carts, sum(monto_dls::DECIMAL(28, 2))::DOUBLE AS usd
FROM wide WHERE estado_shestp = 'Pago' GROUP BY provincia, campania

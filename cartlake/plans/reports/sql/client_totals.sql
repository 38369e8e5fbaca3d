-- What each client bought in all.
-- uses: raw_to_trusted as wide
SELECT id_cliente, nombre, apellido, count(*) AS purchases, round(sum(monto), 3) AS monto,
    sum(cantidad)::BIGINT AS cantidad
FROM wide WHERE estado_shestp = 'Pago' AND id_cliente IS NOT NULL GROUP BY ALL

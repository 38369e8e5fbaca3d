-- uses: raw_to_trusted as wide
SELECT id, row_number() OVER (ORDER BY monto DESC, id) AS amount_rank,
    row_number() OVER (ORDER BY cantidad DESC, id) AS quantity_rank,
    nombre, apellido, monto, cantidad
FROM wide WHERE estado_shestp = 'Pago'

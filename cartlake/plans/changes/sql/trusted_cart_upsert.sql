-- The same as a full rebuild from the current carts.
-- uses: current_carts as carritos, raw_to_trusted as wide
SELECT w.id, c.id_novedad, w.id_cliente, w.fecha, w.provincia, w.campania, w.estado_shestp, w.monto_dls
FROM wide w JOIN carritos c USING (id)

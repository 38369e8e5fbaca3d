-- uses: raw_to_trusted as wide
SELECT id, fecha, email, provincia, monto_dls, campania, rubro, formapago, estado_shest, estado_shestp
FROM wide

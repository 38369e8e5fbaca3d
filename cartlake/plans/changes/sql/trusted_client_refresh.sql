-- The same as a full rebuild with the current clients.
-- uses: current_clients as clientes, raw_to_trusted as wide
SELECT id, id_shcli, nombre, apellido, sexo, email, provincia FROM wide

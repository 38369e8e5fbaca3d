-- The accepted records of the dimensions, with their first fields under every name they can have.
-- uses: origin_validate
SELECT tabla, try_cast(fields[1] AS BIGINT) AS id,
    fields[2] AS nombre, fields[2] AS campania, fields[2] AS formapago, fields[2] AS estado,
    fields[3] AS apellido, fields[3] AS rubro,
    fields[4] AS email, fields[5] AS localidad, fields[6] AS sexo
FROM export_records JOIN origin_validate USING (id_linea, tabla)
WHERE verdict = 'ok' AND tabla <> 'carritos'

-- The columns that the reports read, for the wide table of the accepted records.
-- uses: accepted_carts, accepted_dimensions
WITH d AS (SELECT DISTINCT * FROM accepted_dimensions)
SELECT c.id, c.monto, c.monto_dls, c.cantidad,
    coalesce(upper(trim(c.provincia, ' ')), upper(k.localidad)) AS provincia,
    array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(k.nombre), ' ')], ' ') AS nombre,
    array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(k.apellido), ' ')], ' ') AS apellido,
    k.sexo, g.campania, f.formapago, p.estado AS estado_shestp
FROM accepted_carts c
LEFT JOIN d k ON k.tabla = 'clientes' AND k.id = c.id_cliente
LEFT JOIN d g ON g.tabla = 'campanias' AND g.id = c.id_campania
LEFT JOIN d f ON f.tabla = 'formas_pago' AND f.id = c.id_fpago
LEFT JOIN d p ON p.tabla = 'estados_pago' AND p.id = c.estado_pago

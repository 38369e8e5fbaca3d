-- The exported carts, as changes older than any other, together with their real changes.
SELECT id, id_cliente, id_campania, id_articulo_ppal, id_fpago, estado, estado_pago, fecha_unix,
    email, provincia, courier, monto, monto_dls, cantidad, 'I' AS operacion
FROM carritos
UNION BY NAME
SELECT * FROM carritos_novedades

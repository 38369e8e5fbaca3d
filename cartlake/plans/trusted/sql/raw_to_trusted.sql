-- uses: tidy_carts, tidy_clients
SELECT c.id, c.id_cliente, c.id_campania, c.id_articulo_ppal, c.id_fpago, c.estado, c.estado_pago,
    c.order_date AS fecha, coalesce(c.address, k.address) AS email,
    coalesce(c.own_province, k.town) AS provincia, c.carrier AS courier,
    c.monto, c.monto_dls, c.cantidad,
    k.id AS id_shcli, k.first_name AS nombre, k.last_name AS apellido, k.sexo,
    g.id AS id_shcam, g.campania,
    a.id AS id_shart, a.nombre AS nombre_shart, a.rubro,
    f.id AS id_shfp, f.formapago,
    s.id AS id_shest, s.estado AS estado_shest,
    p.id AS id_shestp, p.estado AS estado_shestp
FROM tidy_carts c
LEFT JOIN tidy_clients k ON k.id = c.id_cliente
LEFT JOIN (SELECT DISTINCT * FROM campanias) g ON g.id = c.id_campania
LEFT JOIN (SELECT DISTINCT * FROM articulos) a ON a.id = c.id_articulo_ppal
LEFT JOIN (SELECT DISTINCT * FROM formas_pago) f ON f.id = c.id_fpago
LEFT JOIN (SELECT DISTINCT * FROM estados_carrito) s ON s.id = c.estado
LEFT JOIN (SELECT DISTINCT * FROM estados_pago) p ON p.id = c.estado_pago

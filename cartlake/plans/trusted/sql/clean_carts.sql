-- uses: tidy_carts
SELECT id, id_cliente, id_campania, id_articulo_ppal, id_fpago, estado, estado_pago,
    order_date AS fecha, address AS email, own_province AS provincia, carrier AS courier,
    monto, monto_dls, cantidad,
    if(10 * count(fecha_pago) OVER () > 3 * count(*) OVER (),
       make_timestamp(fecha_pago * 1000000)::DATE, NULL) AS fecha_pago,
    if(10 * count(fecha_devolucion) OVER () > 3 * count(*) OVER (),
       make_timestamp(fecha_devolucion * 1000000)::DATE, NULL) AS fecha_devolucion,
    if(10 * count(descuento) OVER () > 3 * count(*) OVER (), descuento, NULL) AS descuento,
    if(10 * count(cupon) OVER () > 3 * count(*) OVER (), cupon, NULL) AS cupon
FROM tidy_carts

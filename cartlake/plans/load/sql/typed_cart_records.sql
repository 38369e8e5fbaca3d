-- The kept columns of each cart record, with null for what is not a number.
-- uses: export_records
SELECT id_linea,
    n[1] AS id, n[2] AS id_cliente, n[3] AS id_campania, n[4] AS id_articulo_ppal, n[5] AS id_fpago,
    n[6] AS estado, n[7] AS estado_pago, n[8] AS fecha_unix,
    fields[9] AS email, fields[10] AS provincia, fields[11] AS courier,
    d[12] AS monto, d[13] AS monto_dls, try_cast(n[14] AS INT) AS cantidad,
    n[15] AS fecha_pago, n[16] AS fecha_devolucion, try_cast(n[17] AS INT) AS descuento,
    fields[18] AS cupon
FROM (
    SELECT *,
        [if(regexp_full_match(f, '-?[0-9]+'), try_cast(f AS BIGINT), NULL) FOR f IN fields] AS n,
        [if(regexp_full_match(f, '-?[0-9]{1,308}(\.[0-9]+)?'), try_cast(f AS DOUBLE), NULL)
            FOR f IN fields] AS d
    FROM export_records WHERE tabla = 'carritos'
)

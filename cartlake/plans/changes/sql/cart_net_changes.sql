-- uses: current_carts
SELECT id,
    CASE WHEN b.id IS NULL THEN 'added' WHEN a.id IS NULL THEN 'removed' ELSE 'altered'
    END AS change_kind,
    if(change_kind = 'altered', concat_ws(',',
        if(a.id_cliente IS DISTINCT FROM b.id_cliente, 'id_cliente', NULL),
        if(a.id_campania IS DISTINCT FROM b.id_campania, 'id_campania', NULL),
        if(a.id_articulo_ppal IS DISTINCT FROM b.id_articulo_ppal, 'id_articulo_ppal', NULL),
        if(a.id_fpago IS DISTINCT FROM b.id_fpago, 'id_fpago', NULL),
        if(a.estado IS DISTINCT FROM b.estado, 'estado', NULL),
        if(a.estado_pago IS DISTINCT FROM b.estado_pago, 'estado_pago', NULL),
        if(a.fecha_unix IS DISTINCT FROM b.fecha_unix, 'fecha_unix', NULL),
        if(a.email IS DISTINCT FROM b.email, 'email', NULL),
        if(a.provincia IS DISTINCT FROM b.provincia, 'provincia', NULL),
        if(a.courier IS DISTINCT FROM b.courier, 'courier', NULL),
        if(a.monto IS DISTINCT FROM b.monto, 'monto', NULL),
        if(a.monto_dls IS DISTINCT FROM b.monto_dls, 'monto_dls', NULL),
        if(a.cantidad IS DISTINCT FROM b.cantidad, 'cantidad', NULL)), NULL) AS changed_columns
FROM (SELECT DISTINCT * FROM carritos) b FULL JOIN current_carts a USING (id)
WHERE changed_columns IS DISTINCT FROM ''

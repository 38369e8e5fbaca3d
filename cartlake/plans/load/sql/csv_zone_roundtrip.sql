SELECT id, id_cliente, fecha_unix, nullif(email, '') AS email, nullif(provincia, '') AS provincia,
    monto, cantidad, nullif(cp, '') AS cp, nullif(comentarios, '') AS comentarios,
    nullif(comentarios_internos, '') AS comentarios_internos, costo_logistica
FROM carritos

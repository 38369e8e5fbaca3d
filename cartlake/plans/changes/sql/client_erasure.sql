-- uses: raw_to_trusted as wide, client_history
WITH erased AS (
    SELECT id_cliente, min(momento_unix) AS requested_unix FROM solicitudes_borrado GROUP BY ALL
), carts AS (
    SELECT wide.*, requested_unix, requested_unix IS NULL AS stays, own_province
    FROM wide LEFT JOIN erased USING (id_cliente) JOIN tidy_carts USING (id)
)
SELECT 'trusted' AS stored_in, id, 0 AS version_no, id_cliente,
    if(stays, nombre, NULL) AS nombre, if(stays, apellido, NULL) AS apellido,
    if(stays, email, NULL) AS email, if(stays, sexo, NULL) AS sexo,
    if(stays, provincia, own_province) AS place, monto_dls, requested_unix
FROM carts
UNION ALL
SELECT 'history', id, version_no, id, nombre, apellido, email, sexo, localidad, NULL, NULL
FROM client_history ANTI JOIN erased ON id = id_cliente

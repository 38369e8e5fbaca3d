-- uses: client_identity_clusters
SELECT cluster_id, accounts,
    arg_max(nullif(trim(first_name, ' '), ''), id) AS nombre,
    arg_max(nullif(trim(last_name, ' '), ''), id) AS apellido,
    arg_max(nullif(trim(town, ' '), ''), id) AS localidad,
    arg_max(documento, id) FILTER (documento NOT IN ('', '0')) AS documento,
    arg_max(telefono, id) FILTER (telefono NOT IN ('', '0')) AS telefono,
    arg_max(address, id) FILTER (address LIKE '_%@_%') AS email
FROM tidy_clients JOIN client_identity_clusters USING (id) GROUP BY cluster_id, accounts

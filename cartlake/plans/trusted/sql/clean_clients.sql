-- uses: tidy_clients
SELECT id, first_name AS nombre, last_name AS apellido, address AS email, town AS provincia, sexo,
    if((SELECT 10 * count(documento) > 3 * count(*) FROM clientes), documento, NULL) AS documento,
    if((SELECT 10 * count(telefono) > 3 * count(*) FROM clientes), telefono, NULL) AS telefono,
    if((SELECT 10 * count(fecha_nacimiento) > 3 * count(*) FROM clientes), fecha_nacimiento, NULL)
        AS fecha_nacimiento,
    if((SELECT 10 * count(empresa) > 3 * count(*) FROM clientes), empresa, NULL) AS empresa
FROM tidy_clients

-- Each client's exported row, without a moment, and its last change of each moment.
SELECT id, momento_unix, id_novedad, nombre, apellido, email, localidad, sexo
FROM (FROM clientes UNION ALL BY NAME FROM clientes_novedades)
QUALIFY row_number() OVER (PARTITION BY id, momento_unix ORDER BY id_novedad DESC) = 1

-- The clients as they stand after all changes.
SELECT id, nombre, apellido, email, localidad, sexo
FROM (FROM main.clientes UNION ALL BY NAME FROM clientes_novedades)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY momento_unix DESC, id_novedad DESC) = 1

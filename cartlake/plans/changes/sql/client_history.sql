-- uses: client_states
WITH versions AS (
    SELECT *, [nombre, apellido, email, localidad, sexo] AS state FROM client_states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY momento_unix NULLS FIRST)
)
SELECT id, (row_number() OVER client)::INT AS version_no, nombre, apellido, email, localidad, sexo,
    momento_unix AS from_unix, lead(momento_unix) OVER client AS to_unix
FROM versions WINDOW client AS (PARTITION BY id ORDER BY momento_unix NULLS FIRST)

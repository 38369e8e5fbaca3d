-- DuckDB's levenshtein counts bytes, so one edit is spelled out here on code points.
WITH named AS (
    SELECT DISTINCT id, upper(trim(localidad, ' ')) AS town,
        upper(trim(nombre, ' ') || ' ' || trim(apellido, ' ')) AS name
    FROM clientes
    WHERE trim(nombre, ' ') <> '' AND trim(apellido, ' ') <> '' AND trim(localidad, ' ') <> ''
), near AS MATERIALIZED (
    SELECT a.id AS id_a, b.id AS id_b, a.name AS a, b.name AS b
    FROM named a JOIN named b ON a.town = b.town AND a.id < b.id
    WHERE levenshtein(a.name, b.name) <= 4
)
SELECT id_a, id_b, (a <> b)::INT AS edits
FROM near
WHERE list_bool_or([
    a[:i - 1] = b[:i - 1] AND (a[i + 1:] IN (b[i + 1:], b[i:]) OR a[i:] = b[i + 1:])
    FOR i IN range(1, length(a) + 2)])

-- Each client once, with the cleaned forms of its names, e-mail and town.
SELECT DISTINCT *,
    array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(nombre), ' ')], ' ') AS first_name,
    array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(apellido), ' ')], ' ') AS last_name,
    split(email, '@')[1] || '@' || lower(split(email, '@')[2]) AS address,
    upper(localidad) AS town
FROM clientes

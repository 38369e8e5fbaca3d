-- uses: tidy_carts, tidy_clients
WITH places AS (
    SELECT c.id, nullif(c.own_province, '') AS province, nullif(trim(k.town, ' '), '') AS localidad
    FROM tidy_carts c LEFT JOIN tidy_clients k ON k.id = c.id_cliente
), winners AS (
    SELECT localidad, province AS inferred_provincia,
        count(*) / sum(count(*)) OVER (PARTITION BY localidad) AS vote_share
    FROM places WHERE province IS NOT NULL GROUP BY localidad, province
    QUALIFY row_number() OVER (PARTITION BY localidad ORDER BY count(*) DESC, province) = 1
)
SELECT id, localidad, inferred_provincia, vote_share
FROM places LEFT JOIN winners USING (localidad) WHERE province IS NULL

-- uses: tidy_carts, tidy_clients
SELECT field_name,
    CASE WHEN cart IS NULL AND client IS NULL THEN 'missing' WHEN cart IS NULL THEN 'filled'
        WHEN client IS NULL THEN 'cart_only' WHEN cart = client THEN 'agree' ELSE 'differ'
    END AS outcome,
    count(*) AS carts
FROM (
    SELECT unnest(['email', 'provincia']) AS field_name,
        unnest([c.address, c.own_province]) AS cart, unnest([k.address, k.town]) AS client
    FROM tidy_carts c LEFT JOIN tidy_clients k ON k.id = c.id_cliente
)
GROUP BY ALL

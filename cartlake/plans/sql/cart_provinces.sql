-- Each cart's province in the wide table: its own, or else its client's town.
-- uses: tidy_carts, tidy_clients
SELECT c.id, coalesce(c.own_province, k.town) AS province
FROM tidy_carts c LEFT JOIN tidy_clients k ON k.id = c.id_cliente

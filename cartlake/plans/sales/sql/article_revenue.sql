-- The exact paid dollars of each article that carts name.
-- uses: paid_carts
SELECT id_articulo_ppal, sum(dollars) AS dollars
FROM paid_carts WHERE id_articulo_ppal IS NOT NULL GROUP BY ALL

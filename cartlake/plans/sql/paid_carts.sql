-- The paid carts.
-- uses: flagged_carts
SELECT * FROM flagged_carts WHERE paid

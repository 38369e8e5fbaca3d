-- The carts as they stand after all changes.
-- uses: cart_versions
SELECT * FROM cart_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY momento_unix DESC, id_novedad DESC) = 1
    AND operacion <> 'D'

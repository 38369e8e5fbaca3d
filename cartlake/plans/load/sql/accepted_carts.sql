-- The distinct carts among the accepted records.
-- uses: typed_cart_records, origin_validate
SELECT DISTINCT * EXCLUDE (id_linea) FROM typed_cart_records
WHERE id_linea IN (SELECT id_linea FROM origin_validate WHERE verdict = 'ok')

-- uses: typed_cart_records
SELECT * EXCLUDE (id_linea), count(*) AS copies FROM typed_cart_records GROUP BY ALL

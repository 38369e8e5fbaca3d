-- uses: tidy_carts
WITH flags AS (
    SELECT if(fecha_unix > 0, strftime(order_date, '%Y-%m'), NULL) AS cart_month,
        unnest(['fecha_pago', 'fecha_devolucion', 'descuento', 'cupon']) AS column_name,
        unnest([fecha_pago IS NULL, fecha_devolucion IS NULL, descuento IS NULL, cupon IS NULL])
            AS is_null
    FROM tidy_carts
), months AS (
    SELECT column_name, cart_month, count(*) AS carts, count(*) FILTER (is_null) AS n_nulls
    FROM flags GROUP BY ALL
)
SELECT *, n_nulls * 100 / carts AS null_pct,
    sum(n_nulls) OVER so_far * 100 / sum(carts) OVER so_far AS null_pct_so_far,
    null_pct_so_far < 70 AS kept_so_far
FROM months WINDOW so_far AS (PARTITION BY column_name ORDER BY cart_month NULLS FIRST)

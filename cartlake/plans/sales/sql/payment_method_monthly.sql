-- uses: raw_to_trusted as wide
SELECT *, carts / sum(carts) OVER (PARTITION BY cart_month) AS month_share,
    paid_carts / carts AS paid_share
FROM (
    SELECT strftime(fecha, '%Y-%m') AS cart_month, formapago, count(*) AS carts,
        count(*) FILTER (estado_shestp = 'Pago') AS paid_carts
    FROM wide GROUP BY ALL
)

-- uses: tidy_carts
WITH rates AS (
    SELECT order_date AS rate_date, median(monto / monto_dls) AS rate
    FROM tidy_carts WHERE fecha_unix > 0 AND monto > 0 AND monto_dls > 0 GROUP BY ALL
)
SELECT id, order_date AS fecha, rate_date, rate, monto / rate AS filled_usd
FROM tidy_carts ASOF LEFT JOIN rates ON order_date >= rate_date
WHERE fecha_unix > 0 AND monto IS NOT NULL AND monto_dls IS NULL

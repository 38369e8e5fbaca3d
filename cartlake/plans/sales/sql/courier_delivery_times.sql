-- uses: cart_provinces
SELECT carrier AS courier, province AS provincia, count(*) AS deliveries,
    quantile_cont((fecha_entrega - fecha_unix) / 86400, 0.5) AS median_days,
    quantile_cont((fecha_entrega - fecha_unix) / 86400, 0.9) AS p90_days
FROM tidy_carts JOIN cart_provinces USING (id)
WHERE fecha_unix > 0 AND fecha_entrega >= fecha_unix GROUP BY carrier, province

-- uses: paid_carts
SELECT formapago, count(*) AS payments,
    quantile_cont((fecha_pago - fecha_unix) / 3600, 0.5) AS median_hours,
    quantile_cont((fecha_pago - fecha_unix) / 3600, 0.9) AS p90_hours
FROM paid_carts LEFT JOIN (SELECT DISTINCT id, formapago FROM formas_pago) f ON f.id = id_fpago
WHERE fecha_unix > 0 AND fecha_pago >= fecha_unix GROUP BY formapago

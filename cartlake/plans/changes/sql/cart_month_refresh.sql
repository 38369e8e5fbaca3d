-- uses: current_carts
SELECT coalesce(strftime(make_timestamp(fecha_unix * 1000000), '%Y-%m'), 'none') AS cart_month,
    bool_or(id IN (SELECT id FROM carritos_novedades)) AS rewritten,
    count(*) FILTER (afterwards) AS carts, round(sum(monto_dls) FILTER (afterwards), 3) AS usd
FROM (
    SELECT id, fecha_unix, monto_dls, false AS afterwards FROM carritos
    UNION ALL SELECT id, fecha_unix, monto_dls, true FROM current_carts
)
GROUP BY ALL

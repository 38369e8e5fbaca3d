SELECT strftime(make_timestamp(fecha_unix * 1000000), '%Y-%m') AS cart_month,
    count(*) AS raw_rows, count(*) FILTER (nth > 1) AS repeated_rows,
    count(*) FILTER (nth = 1) AS trusted_rows,
    round(sum(monto_dls), 3) AS raw_usd, round(sum(monto_dls) FILTER (nth = 1), 3) AS trusted_usd
FROM (SELECT fecha_unix, monto_dls, row_number() OVER (PARTITION BY id) AS nth FROM carritos)
GROUP BY ALL

-- uses: paid_carts
WITH days AS (
    SELECT make_timestamp((fecha_unix - 3 * 3600) * 1000000)::DATE AS local_date,
        count(*) AS paid_carts, coalesce(sum(dollars), 0)::DOUBLE AS usd
    FROM paid_carts WHERE fecha_unix > 0 GROUP BY ALL
)
SELECT d.local_date, d.paid_carts, d.usd,
    round(sum(e.usd) FILTER (e.local_date > d.local_date - 7) / 7, 3) AS usd_week_avg,
    coalesce(sum(e.usd) FILTER (e.local_date = d.local_date - 7), 0) AS usd_week_ago,
    round(sum(e.usd) FILTER (month(e.local_date) = month(d.local_date)), 3) AS usd_month_to_date
FROM days d JOIN days e ON e.local_date BETWEEN d.local_date - 31 AND d.local_date
GROUP BY d.local_date, d.paid_carts, d.usd

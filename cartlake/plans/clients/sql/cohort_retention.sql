-- uses: paid_carts
WITH cells AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort,
        datediff('month', first_date, order_date)::INT AS months_since,
        count(DISTINCT id_cliente) AS buyers, sum(dollars)::DOUBLE AS usd
    FROM (
        SELECT *, min(order_date) OVER (PARTITION BY id_cliente) AS first_date
        FROM paid_carts WHERE id_cliente IS NOT NULL AND fecha_unix > 0
    )
    GROUP BY ALL
)
SELECT cohort, months_since, buyers,
    buyers / first_value(buyers) OVER (PARTITION BY cohort ORDER BY months_since) AS retention, usd
FROM cells

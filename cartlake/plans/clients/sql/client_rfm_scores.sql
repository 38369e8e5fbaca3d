-- uses: paid_carts
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY usd) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT id_cliente, (DATE '2024-01-01' - max(order_date))::INT AS recency_days,
        count(*) AS purchases, coalesce(sum(dollars), 0)::DOUBLE AS usd
    FROM paid_carts WHERE id_cliente IS NOT NULL AND fecha_unix > 0 AND order_date < '2024-01-01'
    GROUP BY id_cliente
)

-- uses: paid_carts
WITH bought AS (
    SELECT id_cliente, id_articulo_ppal AS article,
        count(*) OVER (PARTITION BY id_articulo_ppal) AS buyers
    FROM paid_carts WHERE id_cliente IS NOT NULL AND id_articulo_ppal IS NOT NULL
    GROUP BY id_cliente, id_articulo_ppal
), pairs AS (
    SELECT a.article AS article_a, b.article AS article_b, count(*) AS both_buyers,
        a.buyers AS buyers_a, b.buyers AS buyers_b
    FROM bought a JOIN bought b ON a.id_cliente = b.id_cliente AND a.article < b.article
    GROUP BY ALL
)
SELECT *, both_buyers * (SELECT count(DISTINCT id_cliente) FROM bought) / (buyers_a * buyers_b) AS lift
FROM pairs WHERE both_buyers >= 3

-- uses: article_revenue
SELECT id_articulo_ppal, rank, dollars::DOUBLE AS usd, so_far / total AS cumulative_share,
    CASE WHEN so_far - dollars < 0.8 * total THEN 'A' WHEN so_far - dollars < 0.95 * total THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best AS rank, sum(dollars) OVER best AS so_far,
        sum(dollars) OVER () AS total
    FROM article_revenue WHERE dollars > 0
    WINDOW best AS (ORDER BY dollars DESC, id_articulo_ppal)
)

-- uses: tidy_carts
WITH gaps AS (
    SELECT *, fecha_unix - lag(fecha_unix) OVER (PARTITION BY id_cliente ORDER BY fecha_unix) AS gap
    FROM tidy_carts WHERE id_cliente IS NOT NULL AND fecha_unix > 0
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY id_cliente ORDER BY fecha_unix) AS visit
    FROM gaps
)
SELECT id_cliente, min(fecha_unix) AS start_unix, max(fecha_unix) AS end_unix, count(*) AS carts,
    sum(dollars)::DOUBLE AS usd
FROM numbered GROUP BY id_cliente, visit

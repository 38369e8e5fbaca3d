-- uses: paid_carts
SELECT winner AS id_campania, count(*) FILTER (nth = 1) AS clients_won,
    count(*) FILTER (nth = 2) AS repeat_clients,
    (sum(dollars) FILTER (nth = 1))::DOUBLE AS first_usd,
    (sum(dollars) FILTER (nth > 1))::DOUBLE AS later_usd
FROM (
    SELECT dollars, row_number() OVER client AS nth, first_value(id_campania) OVER client AS winner
    FROM paid_carts WHERE id_cliente IS NOT NULL AND fecha_unix > 0
    WINDOW client AS (PARTITION BY id_cliente ORDER BY fecha_unix, id)
)
GROUP BY winner

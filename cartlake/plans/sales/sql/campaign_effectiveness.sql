-- uses: flagged_carts
SELECT g.id AS id_campania, g.campania, count(c.id) AS carts, count(*) FILTER (paid) AS paid_carts,
    count(DISTINCT id_cliente) FILTER (paid) AS buyers, (sum(dollars) FILTER (paid))::DOUBLE AS usd,
    paid_carts / nullif(carts, 0) AS conversion,
    if(g.dbsize > 0, usd / g.dbsize, NULL) AS usd_per_contact
FROM (SELECT DISTINCT * FROM campanias) g LEFT JOIN flagged_carts c ON c.id_campania = g.id
GROUP BY g.id, g.campania, g.dbsize

-- uses: flagged_carts
SELECT order_date AS fecha, id_campania, count(*) AS carts, count(*) FILTER (paid) AS paid_carts,
    (sum(dollars) FILTER (paid))::DOUBLE AS usd
FROM flagged_carts WHERE fecha_unix IS NOT NULL GROUP BY order_date, id_campania

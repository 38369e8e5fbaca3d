-- uses: raw_to_trusted as wide
SELECT grouping(cart_year, provincia, rubro)::INT AS rolled_up, cart_year, provincia, rubro,
    count(*) AS paid_carts, count(DISTINCT id_cliente) AS buyers, round(sum(monto_dls), 3) AS usd
FROM (SELECT *, year(fecha)::INT AS cart_year FROM wide WHERE estado_shestp = 'Pago')
GROUP BY CUBE (cart_year, provincia, rubro) HAVING count(*) > 0

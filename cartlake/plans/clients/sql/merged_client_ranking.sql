-- uses: paid_carts, client_identity_clusters
SELECT row_number() OVER (ORDER BY sum(amount) DESC, cluster_id) AS rank, cluster_id, accounts,
    count(*) AS purchases, sum(amount)::DOUBLE AS monto
FROM paid_carts c JOIN client_identity_clusters k ON k.id = c.id_cliente
GROUP BY cluster_id, accounts QUALIFY rank <= 10

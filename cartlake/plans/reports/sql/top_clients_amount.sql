-- uses: client_totals
SELECT row_number() OVER (ORDER BY monto DESC, id_cliente) AS rank, * EXCLUDE (cantidad)
FROM client_totals QUALIFY rank <= 10

-- uses: client_totals
SELECT row_number() OVER (ORDER BY purchases DESC, id_cliente) AS rank, * EXCLUDE (monto)
FROM client_totals QUALIFY rank <= 10

-- uses: paid_purchase_ranking
SELECT amount_rank AS rank, nombre, apellido, monto FROM paid_purchase_ranking WHERE rank <= 10

-- uses: paid_purchase_ranking
SELECT quantity_rank AS rank, nombre, apellido, cantidad FROM paid_purchase_ranking WHERE rank <= 10

-- uses: paid_carts, tidy_clients
WITH sexes AS (
    SELECT id, upper(trim(sexo, ' ')) AS sex FROM tidy_clients WHERE sex IN ('F', 'M', 'X')
), cells AS (
    SELECT id_campania, sex AS sexo, count(DISTINCT id_cliente) AS buyers,
        sum(dollars)::DOUBLE AS usd
    FROM paid_carts LEFT JOIN sexes ON sexes.id = id_cliente
    WHERE id_campania IS NOT NULL AND id_cliente IS NOT NULL GROUP BY id_campania, sex
)
SELECT *, buyers / sum(buyers) OVER (PARTITION BY id_campania) AS buyer_share,
    buyer_share / (sum(buyers) OVER (PARTITION BY sexo) / sum(buyers) OVER ()) AS lift
FROM cells

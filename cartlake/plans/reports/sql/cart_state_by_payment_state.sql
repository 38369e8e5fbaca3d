-- uses: raw_to_trusted as wide
SELECT estado_shest, estado_shestp, count(*) AS carts,
    round(100 * sum(count(*)) OVER own / sum(count(*)) OVER (), 3) AS state_pct,
    100 * count(*) / sum(count(*)) OVER own AS pct_of_state
FROM wide GROUP BY estado_shest, estado_shestp
WINDOW own AS (PARTITION BY estado_shest)

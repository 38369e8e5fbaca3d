-- uses: tidy_carts
SELECT id, id_articulo_ppal, monto_dls / cantidad AS unit_usd,
    median(monto_dls / cantidad) OVER article AS median_usd
FROM tidy_carts WHERE id_articulo_ppal IS NOT NULL AND monto_dls > 0 AND cantidad > 0
WINDOW article AS (PARTITION BY id_articulo_ppal)
QUALIFY count(*) OVER article >= 5 AND (unit_usd > 5 * median_usd OR unit_usd < median_usd / 5)

-- uses: raw_to_trusted as wide
WITH paid AS (
    SELECT *, concat(nombre, ' ', apellido) AS buyer FROM wide WHERE estado_shestp = 'Pago'
), lines(report, shown, label, id, measure) AS (
    SELECT 'states', NULL, estado_shestp, NULL, count(*)::DOUBLE FROM wide GROUP BY estado_shestp
    UNION ALL SELECT 'sex', NULL, sexo, NULL, count(*) FROM wide GROUP BY sexo
    UNION ALL SELECT 'methods', 5, formapago, NULL, count(*) FROM wide GROUP BY formapago
    UNION ALL SELECT 'campaigns', 10, campania, NULL, round(sum(monto_dls), 3) FROM paid
        GROUP BY campania
    UNION ALL SELECT 'provinces', 10, provincia, NULL, round(sum(monto_dls), 3) FROM wide
        GROUP BY provincia
    UNION ALL SELECT 'amount', 10, buyer, id, monto FROM paid
    UNION ALL SELECT 'quantity', 10, buyer, id, cantidad FROM paid
)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY measure DESC, id, label) AS rank,
    label, measure,
    if(report = 'states', round(100 * measure / (SELECT count(*) FROM wide), 3), NULL) AS porcentaje
FROM lines
QUALIFY shown IS NULL OR rank <= shown

-- uses: accepted_carts
SELECT 'raw' AS zone_name, tabla, count(*) FILTER (verdict = 'ok') AS n_rows
FROM table_widths LEFT JOIN origin_validate USING (tabla) GROUP BY tabla
UNION ALL
SELECT 'rejected', tabla, count(*) FILTER (verdict <> 'ok')
FROM table_widths LEFT JOIN origin_validate USING (tabla) GROUP BY tabla
UNION ALL
SELECT 'trusted', 'carritos', count(*) FROM accepted_carts

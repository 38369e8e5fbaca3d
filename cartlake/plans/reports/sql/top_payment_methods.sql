-- uses: raw_to_trusted as wide
SELECT formapago, count(*) AS usos FROM wide GROUP BY formapago ORDER BY usos DESC, formapago LIMIT 5

-- uses: raw_to_trusted as wide
SELECT sexo, count(*) AS cant, count(DISTINCT id_shcli) AS known_clients FROM wide GROUP BY sexo

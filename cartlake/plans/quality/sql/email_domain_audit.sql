-- uses: tidy_carts, tidy_clients
SELECT tabla, split(address, '@')[2] AS email_domain, count(*) AS n_rows,
    count(DISTINCT address) AS addresses, count(*) FILTER (address IS DISTINCT FROM email) AS altered
FROM (
    SELECT 'carritos' AS tabla, email, address FROM tidy_carts
    UNION ALL SELECT 'clientes', email, address FROM tidy_clients
)
WHERE email IS NOT NULL GROUP BY ALL

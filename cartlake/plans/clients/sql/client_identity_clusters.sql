-- uses: tidy_clients
WITH RECURSIVE identifiers AS (
    SELECT id, 'paper ' || documento AS identifier FROM tidy_clients WHERE documento NOT IN ('', '0')
    UNION ALL SELECT id, 'phone ' || telefono FROM tidy_clients WHERE telefono NOT IN ('', '0')
    UNION ALL SELECT id, 'email ' || address FROM tidy_clients WHERE address LIKE '_%@_%'
), chained AS (
    SELECT id, min(id) OVER (PARTITION BY identifier) AS other FROM identifiers
), links AS (
    SELECT id, other FROM chained UNION SELECT other, id FROM chained
), reached AS (
    SELECT id, id AS origin FROM tidy_clients
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS accounts
FROM reached GROUP BY id

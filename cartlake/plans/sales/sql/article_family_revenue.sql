-- uses: article_revenue
WITH RECURSIVE nodes AS (
    SELECT DISTINCT id, parent_articulo AS parent, dollars
    FROM articulos LEFT JOIN article_revenue ON id_articulo_ppal = id
), rooted AS (
    SELECT id, [id] AS chain, dollars FROM nodes
    WHERE parent IS NULL OR parent NOT IN (SELECT id FROM nodes)
    UNION ALL
    SELECT n.id, list_append(r.chain, n.id), n.dollars FROM nodes n JOIN rooted r ON n.parent = r.id
), branches AS (
    SELECT id, sum(dollars) AS dollars FROM (SELECT unnest(chain) AS id, dollars FROM rooted) GROUP BY id
)
SELECT id, chain[1] AS root_id, (len(chain) - 1)::INT AS depth, nodes.dollars::DOUBLE AS own_usd,
    branches.dollars::DOUBLE AS branch_usd
FROM nodes LEFT JOIN rooted USING (id) LEFT JOIN branches USING (id)

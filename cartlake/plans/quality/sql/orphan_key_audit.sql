-- uses: tidy_carts
WITH uses AS (
    FROM (SELECT id_cliente, id_campania, id_articulo_ppal, id_fpago, estado, estado_pago
          FROM tidy_carts)
    UNPIVOT INCLUDE NULLS (id FOR name IN (COLUMNS(*)))
), ids AS (
    SELECT 'id_cliente' AS name, id FROM clientes
    UNION SELECT 'id_campania', id FROM campanias
    UNION SELECT 'id_articulo_ppal', id FROM articulos
    UNION SELECT 'id_fpago', id FROM formas_pago
    UNION SELECT 'estado', id FROM estados_carrito
    UNION SELECT 'estado_pago', id FROM estados_pago
), orphans AS (
    FROM uses ANTI JOIN ids USING (name, id) WHERE id IS NOT NULL
)
SELECT key_column,
    (SELECT count(*) FROM uses JOIN ids USING (name, id) WHERE name = key_column) AS matched_carts,
    (SELECT count(*) FROM uses WHERE name = key_column AND id IS NULL) AS null_carts,
    (SELECT count(*) FROM orphans WHERE name = key_column) AS orphan_carts,
    (SELECT count(DISTINCT id) FROM orphans WHERE name = key_column) AS orphan_keys,
    (SELECT count(*) FROM ids ANTI JOIN uses USING (name, id) WHERE name = key_column) AS unused_ids
FROM unnest(['id_cliente', 'id_campania', 'id_articulo_ppal', 'id_fpago', 'estado', 'estado_pago'])
    AS relations(key_column)

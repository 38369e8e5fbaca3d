-- uses: replayed_records
WITH typed AS (
    SELECT tabla, fields AS t, [try_cast(f AS BIGINT) FOR f IN fields] AS n FROM replayed_records
), c AS (
    SELECT DISTINCT n[:8] AS n, t[9] AS email, t[10] AS provincia, t[11] AS courier,
        try_cast(t[12] AS DOUBLE) AS monto, try_cast(t[13] AS DOUBLE) AS monto_dls,
        n[14:17] AS counts, t[18] AS cupon
    FROM typed WHERE tabla = 'carritos'
), d AS (SELECT DISTINCT tabla, n[1] AS id, t FROM typed WHERE tabla <> 'carritos')
SELECT c.n[1] AS id, c.n[2] AS id_cliente, c.n[3] AS id_campania, c.n[4] AS id_articulo_ppal,
    c.n[5] AS id_fpago, c.n[6] AS estado, c.n[7] AS estado_pago,
    make_timestamp(c.n[8] * 1000000)::DATE AS fecha,
    coalesce(split(c.email, '@')[1] || '@' || lower(split(c.email, '@')[2]),
             split(k.t[4], '@')[1] || '@' || lower(split(k.t[4], '@')[2])) AS email,
    coalesce(upper(trim(c.provincia, ' ')), upper(k.t[5])) AS provincia,
    upper(trim(c.courier, ' ')) AS courier, c.monto, c.monto_dls, c.counts[1]::INT AS cantidad,
    k.id AS id_shcli,
    array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(k.t[2]), ' ')], ' ') AS nombre,
    array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(k.t[3]), ' ')], ' ') AS apellido,
    k.t[6] AS sexo, g.id AS id_shcam, g.t[2] AS campania,
    a.id AS id_shart, a.t[2] AS nombre_shart, a.t[3] AS rubro, f.id AS id_shfp, f.t[2] AS formapago,
    s.id AS id_shest, s.t[2] AS estado_shest, p.id AS id_shestp, p.t[2] AS estado_shestp
FROM c
LEFT JOIN d k ON k.tabla = 'clientes' AND k.id = c.n[2]
LEFT JOIN d g ON g.tabla = 'campanias' AND g.id = c.n[3]
LEFT JOIN d a ON a.tabla = 'articulos' AND a.id = c.n[4]
LEFT JOIN d f ON f.tabla = 'formas_pago' AND f.id = c.n[5]
LEFT JOIN d s ON s.tabla = 'estados_carrito' AND s.id = c.n[6]
LEFT JOIN d p ON p.tabla = 'estados_pago' AND p.id = c.n[7]

SELECT tabla, id, label, if(10 * count(nota) OVER own > 3 * count(*) OVER own, nota, NULL) AS nota
FROM (
    SELECT 'campanias' AS tabla, id, campania AS label, nota FROM campanias
    UNION SELECT 'formas_pago', id, formapago, nota FROM formas_pago
    UNION SELECT 'estados_carrito', id, estado, nota FROM estados_carrito
    UNION SELECT 'estados_pago', id, estado, nota FROM estados_pago
)
WINDOW own AS (PARTITION BY tabla)

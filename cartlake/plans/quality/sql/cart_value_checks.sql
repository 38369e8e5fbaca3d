-- uses: flagged_carts as c
SELECT id, 'amount' AS failed_check FROM c WHERE monto IS NULL OR monto <= 0
UNION ALL SELECT id, 'quantity' FROM c WHERE cantidad IS NULL OR cantidad <= 0
UNION ALL SELECT id, 'order_date' FROM c
    WHERE fecha_unix IS NULL OR fecha_unix <= 0 OR order_date >= '2024-01-01'
UNION ALL SELECT id, 'payment_date' FROM c WHERE fecha_pago < fecha_unix
UNION ALL SELECT id, 'paid_without_usd' FROM c WHERE paid AND monto_dls IS NULL
UNION ALL SELECT id, 'email' FROM c WHERE email NOT LIKE '_%@_%' OR email LIKE '%@%@%'

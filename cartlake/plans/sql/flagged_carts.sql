-- Each cart once, and whether it is paid.
-- uses: tidy_carts
SELECT *, coalesce(estado_pago IN (SELECT id FROM estados_pago WHERE estado = 'Pago'), false) AS paid
FROM tidy_carts

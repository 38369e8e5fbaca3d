-- The columns of the seven source tables, numbered in file order.
SELECT table_name AS tabla, column_name, ordinal_position::INT AS column_no, data_type
FROM information_schema.columns
WHERE table_name IN ('carritos', 'clientes', 'campanias', 'articulos', 'formas_pago',
                     'estados_carrito', 'estados_pago')

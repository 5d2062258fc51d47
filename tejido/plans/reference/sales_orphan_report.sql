SELECT id_venta, 'null_cliente' AS reason, id_cliente, id_producto FROM ventas WHERE id_cliente IS NULL
UNION ALL
SELECT id_venta, 'unknown_cliente', id_cliente, id_producto FROM ventas v
 WHERE id_cliente IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id_cliente = v.id_cliente)
UNION ALL
SELECT id_venta, 'null_producto', id_cliente, id_producto FROM ventas WHERE id_producto IS NULL
UNION ALL
SELECT id_venta, 'unknown_producto', id_cliente, id_producto FROM ventas v
 WHERE id_producto IS NOT NULL AND NOT EXISTS (SELECT 1 FROM productos p WHERE p.id_producto = v.id_producto)

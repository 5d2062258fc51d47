SELECT p.id_producto, p.nombre_producto, p.precio
FROM productos p
WHERE NOT EXISTS (SELECT 1 FROM ventas v WHERE v.id_producto = p.id_producto)

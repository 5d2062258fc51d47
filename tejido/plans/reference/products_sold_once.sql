SELECT p.id_producto, p.nombre_producto
FROM ventas v JOIN productos p ON p.id_producto = v.id_producto
GROUP BY p.id_producto, p.nombre_producto
HAVING COUNT(*) = 1

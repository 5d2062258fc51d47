SELECT p.id_producto, p.nombre_producto, SUM(v.cantidad * p.precio) AS monto
FROM ventas v JOIN productos p ON p.id_producto = v.id_producto
GROUP BY p.id_producto, p.nombre_producto

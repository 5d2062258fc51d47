SELECT p.id_producto, p.nombre_producto, s.n_ids,
       (SELECT COUNT(*) FROM ventas v WHERE v.id_producto = p.id_producto) AS transacciones
FROM productos p
JOIN (SELECT nombre_producto, COUNT(*) AS n_ids FROM productos WHERE nombre_producto IS NOT NULL
      GROUP BY nombre_producto HAVING COUNT(*) >= 2) s ON s.nombre_producto = p.nombre_producto

SELECT p.id_producto, SUM(v.cantidad * p.precio) AS monto, SUM(v.cantidad) AS unidades,
       SUM(v.cantidad * p.precio) / NULLIF(SUM(v.cantidad), 0) AS precio_medio
FROM ventas v JOIN productos p ON p.id_producto = v.id_producto
GROUP BY p.id_producto

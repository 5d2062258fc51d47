SELECT id_producto, monto, CAST(RANK() OVER (ORDER BY monto DESC NULLS LAST) AS INTEGER) AS ranking
FROM (SELECT p.id_producto, SUM(v.cantidad * p.precio) AS monto
      FROM ventas v JOIN productos p ON p.id_producto = v.id_producto
      GROUP BY p.id_producto)

SELECT ciudad, CAST(rank AS INTEGER) AS rank, id_producto, nombre_producto, unidades
FROM (SELECT c.ciudad, p.id_producto, p.nombre_producto, SUM(v.cantidad) AS unidades,
             row_number() OVER (PARTITION BY c.ciudad ORDER BY SUM(v.cantidad) DESC NULLS LAST, p.id_producto) AS rank
      FROM ventas v
      JOIN clientes c ON c.id_cliente = v.id_cliente
      JOIN productos p ON p.id_producto = v.id_producto
      GROUP BY c.ciudad, p.id_producto, p.nombre_producto)
WHERE rank <= 3

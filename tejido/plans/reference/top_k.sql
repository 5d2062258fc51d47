SELECT CAST(row_number() OVER (ORDER BY unidades DESC NULLS LAST, id_cliente) AS INTEGER) AS rank, id_cliente, nombre, unidades
FROM (SELECT c.id_cliente, c.nombre, SUM(v.cantidad) AS unidades
      FROM ventas v JOIN clientes c ON c.id_cliente = v.id_cliente
      GROUP BY c.id_cliente, c.nombre)
ORDER BY unidades DESC NULLS LAST, id_cliente
LIMIT 10

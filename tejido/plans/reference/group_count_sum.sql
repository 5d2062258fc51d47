SELECT id_cliente, COUNT(id_venta) AS num_compras, SUM(cantidad) AS unidades
FROM ventas GROUP BY id_cliente

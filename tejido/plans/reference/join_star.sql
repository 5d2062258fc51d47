SELECT v.id_venta, v.id_cliente, c.nombre, c.ciudad, v.id_producto, p.nombre_producto, p.precio, v.fecha, v.cantidad
FROM ventas v
JOIN clientes c ON c.id_cliente = v.id_cliente
JOIN productos p ON p.id_producto = v.id_producto

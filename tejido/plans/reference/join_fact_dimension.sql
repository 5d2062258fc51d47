SELECT v.id_venta, v.id_cliente, v.id_producto, v.fecha, v.cantidad, p.nombre_producto, p.precio
FROM ventas v JOIN productos p ON p.id_producto = v.id_producto

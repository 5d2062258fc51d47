SELECT id_venta, first_id
FROM (SELECT id_venta, MIN(id_venta) OVER (PARTITION BY id_cliente, id_producto, fecha, cantidad) AS first_id
      FROM ventas)
WHERE id_venta <> first_id

SELECT id_venta, id_cliente, id_producto, CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(fecha, '0000') THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) END AS fecha, fecha AS fecha_texto, cantidad FROM ventas

SELECT c.ciudad, CASE WHEN (CASE WHEN regexp_full_match(v.fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(v.fecha, '0000') THEN CAST(try_strptime(v.fecha, '%Y-%m-%d') AS DATE) END) IS NOT NULL THEN substr(v.fecha, 1, 7) END AS mes, COUNT(*) AS transacciones,
       SUM(v.cantidad) AS unidades, SUM(v.cantidad * p.precio) AS monto
FROM ventas v
JOIN clientes c ON c.id_cliente = v.id_cliente
JOIN productos p ON p.id_producto = v.id_producto
GROUP BY 1, 2

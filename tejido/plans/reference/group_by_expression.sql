SELECT id_producto, CASE WHEN (CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(fecha, '0000') THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) END) IS NOT NULL THEN substr(fecha, 1, 4) END AS anio, COUNT(*) AS transacciones, SUM(cantidad) AS unidades
FROM ventas GROUP BY 1, 2

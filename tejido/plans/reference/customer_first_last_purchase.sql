SELECT v.id_cliente, MIN(d) AS primera, MAX(d) AS ultima, COUNT(DISTINCT d) AS dias
FROM (SELECT id_cliente, CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(fecha, '0000') THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) END AS d FROM ventas) v
JOIN clientes c ON c.id_cliente = v.id_cliente
WHERE d IS NOT NULL
GROUP BY v.id_cliente

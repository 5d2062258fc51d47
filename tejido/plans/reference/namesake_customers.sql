SELECT nombre, ciudad, COUNT(*) AS n, list_sort(list(id_cliente)) AS ids
FROM clientes WHERE nombre IS NOT NULL
GROUP BY nombre, ciudad HAVING COUNT(*) >= 2

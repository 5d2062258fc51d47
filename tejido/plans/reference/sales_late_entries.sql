WITH dated AS (
    SELECT id_venta,
           CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(fecha, '0000')
                THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) END AS d
    FROM ventas
), flagged AS (
    SELECT id_venta, d, MAX(d) OVER (ORDER BY id_venta ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS vecinos_max
    FROM dated
)
SELECT id_venta, d AS fecha, vecinos_max, CAST(vecinos_max - d AS BIGINT) AS dias_tarde
FROM flagged
WHERE vecinos_max - d >= 60

SELECT id_venta, row_number() OVER (ORDER BY CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(fecha, '0000') THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) END ASC NULLS LAST, id_venta ASC) AS row_id
FROM ventas

SELECT id_venta, fecha,
       CASE WHEN fecha IS NULL OR trim(fecha) = '' THEN 'missing' ELSE 'invalid' END AS reason
FROM ventas WHERE (CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(fecha, '0000') THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) END) IS NULL

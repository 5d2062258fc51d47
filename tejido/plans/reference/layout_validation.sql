WITH leaves AS (
    SELECT row_no, 'campo_' || elm AS name, pos_ini, pos_fin
    FROM record_layout
    WHERE elm IS NOT NULL AND pos_ini IS NOT NULL AND pos_fin IS NOT NULL
      AND (formato IS NULL OR formato NOT IN ('Grupo', 'GROUP', 'GRP'))
)
SELECT row_no, name, 'duplicate_name' AS problem FROM leaves
WHERE name IN (SELECT name FROM leaves GROUP BY name HAVING COUNT(*) > 1)
UNION ALL
SELECT row_no, name, 'bad_start' FROM leaves WHERE pos_ini < 1
UNION ALL
SELECT row_no, name, 'bad_range' FROM leaves WHERE pos_fin < pos_ini

SELECT row_no, 'campo_' || elm AS name, pos_ini, pos_fin
FROM record_layout
WHERE elm IS NOT NULL AND pos_ini IS NOT NULL AND pos_fin IS NOT NULL
  AND (formato IS NULL OR formato NOT IN ('Grupo', 'GROUP', 'GRP'))
ORDER BY row_no

SELECT row_order, id_parcelle, code_nature_culture
FROM mutation_rows
WHERE id_parcelle != '' AND code_nature_culture != ''

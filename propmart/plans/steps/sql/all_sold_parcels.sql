-- uses: clean_rows
SELECT id_mutation, id_parcelle FROM rel_mutation
UNION ALL
SELECT id_mutation, id_parcelle FROM clean_rows

-- uses: clean_rows
SELECT * FROM rel_mutation
UNION ALL BY NAME
SELECT valeur_fonciere, id_mutation FROM clean_rows

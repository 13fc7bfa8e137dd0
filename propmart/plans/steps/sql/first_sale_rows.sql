-- uses: raw_rows
SELECT row_order, id_mutation, date_mutation, valeur_fonciere
FROM raw_rows
QUALIFY row_order = min(row_order) OVER (PARTITION BY id_mutation)

-- uses: clean_rows
SELECT id_mutation, date_mutation, numero_disposition, nature_mutation, valeur_fonciere,
       id_parcelle, adresse_numero, adresse_suffixe, adresse_code_voie, row_order,
       count(*) OVER (PARTITION BY id_mutation) AS rows_seen
FROM clean_rows
WHERE id_mutation IS NOT NULL
QUALIFY row_order = min(row_order) OVER (PARTITION BY id_mutation)

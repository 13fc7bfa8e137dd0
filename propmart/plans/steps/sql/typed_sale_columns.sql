-- uses: clean_rows
SELECT row_order, id_mutation, date_mutation, numero_disposition, nature_mutation, valeur_fonciere,
       id_parcelle, adresse_numero, adresse_suffixe, adresse_code_voie,
       coalesce(array_to_string(regexp_extract_all(
           invalid_columns, 'date_mutation|numero_disposition|valeur_fonciere'), ','), '')
           AS invalid_columns
FROM clean_rows

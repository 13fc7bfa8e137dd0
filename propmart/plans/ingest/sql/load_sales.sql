-- uses: checked_sales
SELECT id_mutation, date_mutation, numero_disposition, nature_mutation, valeur_fonciere,
       id_parcelle, adresse_numero, adresse_suffixe, adresse_code_voie
FROM checked_sales
WHERE reason IS NULL

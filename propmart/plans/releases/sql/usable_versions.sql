-- uses: clean_rows
-- The first row of each sale in each release, unless it cannot be stored.
WITH versions AS (
    SELECT * FROM clean_rows
    WHERE id_mutation IS NOT NULL
    QUALIFY row_order = min(row_order) OVER (PARTITION BY id_mutation, date_publication)
)
SELECT id_mutation, date_mutation, numero_disposition, nature_mutation, valeur_fonciere,
       id_parcelle, adresse_numero, adresse_suffixe, adresse_code_voie, date_publication
FROM versions
WHERE id_parcelle IS NOT NULL
  AND NOT regexp_matches(invalid_columns, 'date_mutation|disposition|valeur_fonciere')

WITH addresses AS (
    SELECT DISTINCT id_parcelle, adresse_numero, adresse_suffixe, street.adresse_code_voie,
           adresse_nom_voie
    FROM rel_mutation LEFT JOIN rel_voie AS street USING (adresse_code_voie)
)
SELECT row_number() OVER (ORDER BY id_parcelle, adresse_numero NULLS FIRST,
                          adresse_suffixe NULLS FIRST, adresse_code_voie NULLS FIRST)
           AS id_localisation,
       parcel.* EXCLUDE (code_commune), addresses.* EXCLUDE (id_parcelle), code_commune,
       nom_commune, code_postal, ancien_nom_commune, ancien_code_commune, code_departement
FROM rel_parcelle AS parcel
JOIN rel_commune USING (code_commune)
LEFT JOIN addresses USING (id_parcelle)

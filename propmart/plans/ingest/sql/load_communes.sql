-- uses: checked_communes
SELECT code_commune, nom_commune, code_postal, ancien_code_commune, ancien_nom_commune,
       code_departement
FROM checked_communes
WHERE reason IS NULL

-- uses: checked_streets
SELECT adresse_code_voie, adresse_nom_voie, code_commune
FROM checked_streets
WHERE reason IS NULL

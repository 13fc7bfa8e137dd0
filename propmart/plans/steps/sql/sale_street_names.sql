SELECT adresse_code_voie, id_mutation, adresse_nom_voie
FROM rel_mutation LEFT JOIN rel_voie USING (adresse_code_voie)

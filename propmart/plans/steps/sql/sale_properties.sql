SELECT id_mutation, valeur_fonciere, rel_bien.* EXCLUDE (id_mutation)
FROM rel_mutation LEFT JOIN rel_bien USING (id_mutation)

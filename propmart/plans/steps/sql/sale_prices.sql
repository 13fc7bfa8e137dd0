SELECT id_mutation AS sale_id, date_mutation AS sale_date, valeur_fonciere AS price
FROM rel_mutation

SELECT id_mutation, date_mutation, strftime(date_mutation, '%Y%m%d')::INT AS id_temps
FROM rel_mutation

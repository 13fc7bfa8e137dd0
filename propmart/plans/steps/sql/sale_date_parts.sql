SELECT id_mutation, date_mutation, year(date_mutation)::INT AS annee,
       quarter(date_mutation)::INT AS trimestre, month(date_mutation)::INT AS mois
FROM rel_mutation

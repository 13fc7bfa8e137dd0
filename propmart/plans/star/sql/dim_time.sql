SELECT DISTINCT strftime(date_mutation, '%Y%m%d')::INT AS id_temps, date_mutation,
       year(date_mutation)::INT AS annee, quarter(date_mutation)::INT AS trimestre,
       month(date_mutation)::INT AS mois
FROM rel_mutation
WHERE date_mutation IS NOT NULL

SELECT year(date_mutation)::INT AS annee, month(date_mutation)::INT AS mois,
       count(*) AS sale_count, sum(valeur_fonciere)::DECIMAL(25, 2) AS total_value,
       avg(valeur_fonciere) AS mean_value
FROM rel_mutation
WHERE date_mutation IS NOT NULL
GROUP BY ALL

SELECT year(date_mutation)::INT AS annee, nature_mutation, count(*) AS sale_count
FROM rel_mutation
GROUP BY ALL

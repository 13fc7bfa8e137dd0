SELECT month(date_mutation)::INT AS mois, quarter(date_mutation)::INT AS trimestre,
       count(*) AS sale_count, count(*) / sum(count(*)) OVER () AS sale_share
FROM rel_mutation
WHERE date_mutation IS NOT NULL
GROUP BY mois, trimestre

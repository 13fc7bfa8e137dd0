SELECT count(*) AS sale_count, (SELECT count(*) FROM rel_bien) AS property_count,
       sum(valeur_fonciere)::DECIMAL(25, 2) AS total_value, avg(valeur_fonciere) AS mean_value,
       min(date_mutation) AS first_date, max(date_mutation) AS last_date
FROM rel_mutation

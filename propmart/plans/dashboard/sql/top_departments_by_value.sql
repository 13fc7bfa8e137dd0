-- uses: placed_sales
SELECT row_number() OVER (ORDER BY sum(valeur_fonciere) DESC NULLS LAST, code_departement)::INT
           AS value_rank,
       code_departement,
       count(*) AS sale_count, sum(valeur_fonciere)::DECIMAL(25, 2) AS total_value,
       avg(valeur_fonciere) AS mean_value
FROM placed_sales
GROUP BY code_departement
QUALIFY value_rank <= 10

-- uses: placed_sales
WITH months AS (
    SELECT DISTINCT code_departement, date_trunc('month', date_mutation) AS month
    FROM placed_sales
    WHERE date_mutation IS NOT NULL
), aged AS (
    SELECT code_departement, month, valeur_fonciere, date_diff('month', date_mutation, month) AS age
    FROM months JOIN placed_sales USING (code_departement)
)
SELECT code_departement, year(month)::INT AS annee, month(month)::INT AS mois,
       count(*) FILTER (age = 0) AS sale_count, count(*) FILTER (age BETWEEN 0 AND 11) AS sales_12m,
       avg(valeur_fonciere) FILTER (age BETWEEN 0 AND 11) AS mean_value_12m,
       sales_12m / nullif(count(*) FILTER (age BETWEEN 12 AND 23), 0) AS volume_ratio,
       mean_value_12m / nullif(avg(valeur_fonciere) FILTER (age BETWEEN 12 AND 23), 0)
           AS price_ratio
FROM aged
GROUP BY code_departement, month

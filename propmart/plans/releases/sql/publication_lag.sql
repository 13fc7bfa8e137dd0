-- uses: clean_rows
WITH sales AS (
    SELECT *, year(date_mutation)::INT AS annee, quarter(date_mutation)::INT AS trimestre
    FROM clean_rows
    WHERE id_mutation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_mutation ORDER BY date_publication, row_order) = 1
)
SELECT annee, trimestre, date_publication, count(*) AS new_sales,
       avg(date_publication - date_mutation) AS mean_lag_days,
       sum(count(*)) OVER (PARTITION BY annee, trimestre ORDER BY date_publication)
           / sum(count(*)) OVER (PARTITION BY annee, trimestre) AS known_share
FROM sales
WHERE date_mutation IS NOT NULL
GROUP BY annee, trimestre, date_publication

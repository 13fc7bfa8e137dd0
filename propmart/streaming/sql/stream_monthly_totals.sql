-- uses: clean_rows
WITH counted AS (
    SELECT * FROM clean_rows
    WHERE id_mutation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_mutation
                               ORDER BY date_publication DESC, row_order) = 1
)
SELECT code_departement, year(date_mutation)::INT AS annee, month(date_mutation)::INT AS mois,
       count(*) AS sale_count, sum(valeur_fonciere)::DECIMAL(25, 2) AS total_value,
       avg(valeur_fonciere) AS mean_value
FROM counted
WHERE code_departement IS NOT NULL AND date_mutation IS NOT NULL
GROUP BY ALL

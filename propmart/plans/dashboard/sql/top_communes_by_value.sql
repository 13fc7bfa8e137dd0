-- uses: placed_sales
WITH communes AS (
    SELECT code_commune, nom_commune, code_departement, count(*) AS sale_count,
           sum(valeur_fonciere)::DECIMAL(25, 2) AS total_value, avg(valeur_fonciere) AS mean_value,
           (total_value * 100)::HUGEINT * 1_000_000_000_000_000 // count(valeur_fonciere) AS exact
    FROM placed_sales
    GROUP BY code_commune, nom_commune, code_departement
    HAVING count(valeur_fonciere) > 0
), ranked AS (
    SELECT 'total' AS ranked_by,
           row_number() OVER (ORDER BY total_value DESC, code_commune)::INT AS value_rank, *
    FROM communes
    UNION ALL
    SELECT 'mean', row_number() OVER (ORDER BY exact DESC, code_commune)::INT, * FROM communes
)
SELECT * EXCLUDE (exact) FROM ranked WHERE value_rank <= 10

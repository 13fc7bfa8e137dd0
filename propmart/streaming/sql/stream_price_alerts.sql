-- uses: clean_rows, placed_sales
WITH high_enough AS (
    SELECT * FROM placed_sales
    WHERE valeur_fonciere > 0
    QUALIFY 100 * count(*) OVER (PARTITION BY code_departement ORDER BY valeur_fonciere)
            >= 99 * count(*) OVER (PARTITION BY code_departement)
), thresholds AS (
    SELECT code_departement, min(valeur_fonciere) AS threshold_value FROM high_enough GROUP BY ALL
)
SELECT DISTINCT id_mutation, code_departement, valeur_fonciere, threshold_value
FROM clean_rows JOIN thresholds USING (code_departement)
WHERE id_mutation IS NOT NULL AND valeur_fonciere > threshold_value

WITH typed_sales AS (
    SELECT DISTINCT id_mutation, valeur_fonciere, code_type_local
    FROM rel_mutation LEFT JOIN rel_bien USING (id_mutation)
)
SELECT code_type_local, type_local,
       count(*) AS sale_count, sum(valeur_fonciere)::DECIMAL(25, 2) AS total_value,
       avg(valeur_fonciere) AS mean_value
FROM typed_sales LEFT JOIN rel_type_local USING (code_type_local)
GROUP BY ALL

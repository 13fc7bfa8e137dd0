-- uses: placed_sales
WITH facets AS (
    SELECT id_mutation, sale.valeur_fonciere, year(sale.date_mutation)::INT AS annee,
           code_departement, sale.nature_mutation, code_type_local
    FROM rel_mutation AS sale
    LEFT JOIN placed_sales USING (id_mutation)
    LEFT JOIN rel_bien USING (id_mutation)
), memberships AS (
    SELECT grouping(annee, code_departement, nature_mutation, code_type_local)::INT AS unset_mask,
           annee, code_departement, nature_mutation, code_type_local, valeur_fonciere
    FROM facets
    GROUP BY id_mutation, valeur_fonciere,
             CUBE (annee, code_departement, nature_mutation, code_type_local)
)
SELECT * EXCLUDE (valeur_fonciere),
       count(*) AS sale_count, sum(valeur_fonciere)::DECIMAL(25, 2) AS total_value,
       avg(valeur_fonciere) AS mean_value
FROM memberships
GROUP BY ALL

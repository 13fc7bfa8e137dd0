-- uses: placed_sales
WITH land AS (
    SELECT id_parcelle, sum(surface_nature_culture) AS area,
           first(code_nature_culture ORDER BY surface_nature_culture DESC, code_nature_culture)
               AS code_nature_culture
    FROM rel_parcelle_culture
    WHERE surface_nature_culture > 0
    GROUP BY id_parcelle
)
SELECT code_departement, code_nature_culture, nature_culture, count(*) AS sale_count,
       sum(area)::DECIMAL(25, 2) AS total_area, sum(valeur_fonciere)::DECIMAL(25, 2) AS total_value,
       total_value::DOUBLE / total_area AS m2_price
FROM placed_sales
JOIN land USING (id_parcelle)
LEFT JOIN rel_nature_culture USING (code_nature_culture)
WHERE valeur_fonciere > 0
  AND id_mutation NOT IN (SELECT id_mutation FROM rel_bien WHERE code_type_local IS NOT NULL)
GROUP BY code_departement, code_nature_culture, nature_culture

-- uses: placed_sales
WITH areas AS (
    SELECT 'commune' AS area_level, code_commune AS area_code, * FROM placed_sales
    UNION ALL
    SELECT 'departement', code_departement, * FROM placed_sales
)
SELECT area_level, area_code,
       avg(longitude) FILTER (abs(longitude) <= 180 AND abs(latitude) <= 90) AS longitude,
       avg(latitude) FILTER (abs(longitude) <= 180 AND abs(latitude) <= 90) AS latitude,
       count(*) AS sale_count, sum(valeur_fonciere)::DECIMAL(25, 2) AS total_value,
       avg(valeur_fonciere) AS mean_value
FROM areas
GROUP BY area_level, area_code

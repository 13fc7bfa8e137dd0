-- uses: home_sales
-- The figures by which communes are sorted into segments.
SELECT code_commune, count(*) AS sale_count, median(m2_price) AS median_m2_price,
       avg(surface_reelle_bati) AS mean_area, avg((code_type_local = '2')::INT) AS flat_share
FROM home_sales JOIN rel_parcelle USING (id_parcelle)
GROUP BY code_commune
HAVING sale_count >= 5

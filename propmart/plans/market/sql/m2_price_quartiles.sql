-- uses: home_sales
SELECT code_commune, year(date_mutation)::INT AS annee, code_type_local, count(*) AS sale_count,
       quantile_cont(m2_price, 0.25) AS q1, quantile_cont(m2_price, 0.5) AS median_m2_price,
       quantile_cont(m2_price, 0.75) AS q3
FROM home_sales JOIN rel_parcelle USING (id_parcelle)
WHERE date_mutation IS NOT NULL
GROUP BY ALL

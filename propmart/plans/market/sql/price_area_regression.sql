-- uses: home_sales
WITH points AS (
    SELECT code_departement, code_type_local, ln(valeur_fonciere) AS y, ln(surface_reelle_bati) AS x
    FROM home_sales JOIN rel_parcelle USING (id_parcelle) JOIN rel_commune USING (code_commune)
)
SELECT code_departement, code_type_local, count(*) AS sale_count, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept,
       CASE WHEN count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY code_departement, code_type_local
HAVING count(*) >= 10 AND count(DISTINCT x) > 1

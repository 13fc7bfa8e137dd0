-- uses: home_sales
WITH judged AS (
    SELECT *, quantile_cont(m2_price, 0.25) OVER market AS q1,
           quantile_cont(m2_price, 0.75) OVER market AS q3
    FROM home_sales JOIN rel_parcelle USING (id_parcelle)
    WINDOW market AS (PARTITION BY code_commune, code_type_local)
    QUALIFY count(*) OVER market >= 10
)
SELECT id_mutation, code_commune, code_type_local, m2_price, q1 - 1.5 * (q3 - q1) AS low_fence,
       q3 + 1.5 * (q3 - q1) AS high_fence, if(m2_price < low_fence, 'low', 'high') AS side
FROM judged
WHERE m2_price NOT BETWEEN low_fence - 1e-6 AND high_fence + 1e-6

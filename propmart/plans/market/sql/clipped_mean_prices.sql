-- uses: home_sales
WITH RECURSIVE kept (pass, code_departement, code_type_local, m2_price) AS (
    SELECT 0, code_departement, code_type_local, m2_price
    FROM home_sales JOIN rel_parcelle USING (id_parcelle) JOIN rel_commune USING (code_commune)
    UNION ALL
    SELECT pass + 1, code_departement, code_type_local, m2_price
    FROM (SELECT *, abs(ln(m2_price) - avg(ln(m2_price)) OVER market)
                    > 3 * stddev_pop(ln(m2_price)) OVER market + 1e-9 AS extreme
          FROM kept
          WINDOW market AS (PARTITION BY code_departement, code_type_local))
    QUALIFY bool_or(extreme) OVER (PARTITION BY code_departement, code_type_local) AND NOT extreme
), marked AS (
    SELECT *, pass = max(pass) OVER (PARTITION BY code_departement, code_type_local) AS is_last
    FROM kept
)
SELECT code_departement, code_type_local, count(*) FILTER (pass = 0) AS sale_count,
       count(*) FILTER (is_last) AS kept_count, max(pass) AS round_count,
       avg(m2_price) FILTER (is_last) AS mean_m2_price
FROM marked
GROUP BY ALL

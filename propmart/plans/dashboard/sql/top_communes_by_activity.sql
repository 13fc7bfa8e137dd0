-- uses: placed_sales
SELECT row_number() OVER (ORDER BY count(*) DESC, code_commune)::INT AS activity_rank,
       code_commune, nom_commune, code_departement, count(*) AS sale_count,
       count(*) / sum(count(*)) OVER (PARTITION BY code_departement) AS department_share
FROM placed_sales
GROUP BY code_commune, nom_commune, code_departement
QUALIFY activity_rank <= 10

-- uses: placed_sales
SELECT row_number() OVER (ORDER BY count(*) DESC, code_departement)::INT AS activity_rank,
       code_departement, count(*) AS sale_count, count(*) / sum(count(*)) OVER () AS sale_share
FROM placed_sales
GROUP BY code_departement
QUALIFY activity_rank <= 10

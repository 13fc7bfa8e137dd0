-- uses: placed_sales, fact_rows
WITH repeats AS (
    SELECT id_mutation, count(*) AS fanout, sum(valeur_fonciere) AS repeated_value,
           count(valeur_fonciere) AS priced_rows
    FROM fact_rows
    GROUP BY ALL
)
SELECT code_departement, count(*) AS sale_count, sum(fanout)::BIGINT AS fact_rows,
       max(fanout) AS max_fanout, sum(valeur_fonciere)::DECIMAL(25, 2) AS sale_total,
       avg(valeur_fonciere) AS sale_mean, sum(repeated_value)::DECIMAL(25, 2) AS fact_total,
       sum(repeated_value)::DOUBLE / sum(priced_rows) AS fact_mean
FROM placed_sales JOIN repeats USING (id_mutation)
GROUP BY ALL

WITH placed AS (
    SELECT valeur_fonciere AS price,
           (100 * (row_number() OVER (ORDER BY price) - 1) // count(*) OVER () + 1)::INT AS centile
    FROM rel_mutation
    WHERE price > 0
)
SELECT centile, count(*) AS sale_count, min(price) AS min_value, max(price) AS max_value,
       sum(price)::DECIMAL(25, 2) AS total_value,
       sum(sum(price)) OVER (ORDER BY centile) / sum(sum(price)) OVER () AS cumulative_share
FROM placed
GROUP BY centile

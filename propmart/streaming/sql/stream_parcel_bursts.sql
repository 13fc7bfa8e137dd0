-- uses: clean_rows
WITH events AS (
    SELECT id_parcelle, id_mutation, date_mutation,
           date_mutation - lag(date_mutation) OVER (PARTITION BY id_parcelle ORDER BY date_mutation)
               AS gap
    FROM clean_rows
    WHERE id_parcelle IS NOT NULL AND id_mutation IS NOT NULL AND date_mutation IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > 90) OVER (PARTITION BY id_parcelle ORDER BY date_mutation) AS run
    FROM events
)
SELECT id_parcelle, min(date_mutation) AS first_date, max(date_mutation) AS last_date,
       count(DISTINCT id_mutation) AS sale_count
FROM numbered
GROUP BY id_parcelle, run
HAVING sale_count >= 3

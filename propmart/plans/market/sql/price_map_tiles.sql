WITH zoomed AS (
    SELECT *, unnest([1, 10, 100]) AS cells_per_degree
    FROM rel_mutation JOIN rel_parcelle USING (id_parcelle)
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
)
SELECT cells_per_degree, floor(longitude * cells_per_degree)::INT AS cell_x,
       floor(latitude * cells_per_degree)::INT AS cell_y, count(*) AS sale_count,
       count(DISTINCT id_parcelle) AS parcel_count,
       sum(valeur_fonciere)::DECIMAL(25, 2) AS total_value,
       median(valeur_fonciere::DOUBLE) AS median_value
FROM zoomed
GROUP BY ALL

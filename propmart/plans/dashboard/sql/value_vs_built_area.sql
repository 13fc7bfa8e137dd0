WITH sized AS (
    SELECT id_mutation, valeur_fonciere, sum(surface_reelle_bati) AS area
    FROM rel_mutation JOIN rel_bien USING (id_mutation)
    GROUP BY ALL
)
SELECT (area // 25 * 25)::BIGINT AS band_start, count(*) AS sale_count,
       avg(valeur_fonciere) AS mean_value, sum(valeur_fonciere)::DOUBLE / sum(area) AS m2_price
FROM sized
WHERE valeur_fonciere IS NOT NULL AND area > 0
GROUP BY band_start

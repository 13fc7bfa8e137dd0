-- uses: usable_versions
WITH kept AS (
    SELECT DISTINCT date_publication AS as_of FROM mutation_rows ORDER BY as_of DESC LIMIT 3
), shown AS (
    SELECT as_of, id_mutation, date_publication, year(date_mutation)::INT AS annee, valeur_fonciere
    FROM kept
    JOIN (FROM usable_versions UNION ALL BY NAME FROM rel_mutation)
        ON coalesce(date_publication <= as_of, true)
    QUALIFY row_number() OVER (
        PARTITION BY as_of, id_mutation ORDER BY date_publication DESC NULLS LAST) = 1
), stored AS (
    SELECT annee AS year, count(DISTINCT (id_mutation, date_publication)) AS stored_versions
    FROM shown GROUP BY annee
)
SELECT as_of, annee, count(*) AS sale_count, sum(valeur_fonciere)::DECIMAL(25, 2) AS total_value,
       stored_versions
FROM shown JOIN stored ON annee IS NOT DISTINCT FROM year
GROUP BY ALL

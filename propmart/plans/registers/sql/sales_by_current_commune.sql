-- uses: clean_rows
WITH RECURSIVE mergers AS (
    SELECT ancien_code_commune AS former, code_commune AS successor
    FROM clean_rows
    WHERE ancien_code_commune != code_commune
    GROUP BY former, successor
    QUALIFY row_number() OVER (PARTITION BY former ORDER BY count(*) DESC, successor) = 1
), walks (start, reached) AS (
    SELECT former, successor FROM mergers
    UNION
    SELECT start, successor FROM walks JOIN mergers ON former = reached
), ends AS (
    SELECT * FROM walks ANTI JOIN mergers ON former = reached
)
SELECT coalesce(reached, parcel.code_commune) AS code_commune,
       count(DISTINCT start) AS merged_count,
       count(*) AS sale_count, sum(valeur_fonciere)::DECIMAL(25, 2) AS total_value
FROM rel_mutation
JOIN rel_parcelle AS parcel USING (id_parcelle)
LEFT JOIN ends ON start = parcel.code_commune
GROUP BY 1

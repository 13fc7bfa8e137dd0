-- uses: clean_rows
WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY code_commune, adresse_code_voie, adresse_nom_voie) AS uses
    FROM clean_rows
    WHERE code_commune IS NOT NULL AND adresse_code_voie IS NOT NULL
)
SELECT code_commune, adresse_code_voie,
       first(adresse_nom_voie ORDER BY uses DESC, row_order) FILTER (adresse_nom_voie IS NOT NULL)
           AS adresse_nom_voie,
       count(DISTINCT adresse_nom_voie) AS spelling_count, count(*) AS row_count,
       count(DISTINCT id_parcelle) AS parcel_count
FROM named
GROUP BY code_commune, adresse_code_voie

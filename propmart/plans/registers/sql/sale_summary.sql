-- uses: clean_rows
WITH latest AS (
    SELECT * FROM clean_rows
    WHERE id_mutation IS NOT NULL
    QUALIFY date_publication = max(date_publication) OVER (PARTITION BY id_mutation)
), marked AS (
    SELECT *,
           row_order = min(row_order) OVER (PARTITION BY id_mutation, numero_disposition)
               AS opens_disposition,
           code_type_local IS NOT NULL AND row_order = min(row_order) OVER (
               PARTITION BY id_mutation, id_parcelle, lot1_numero, code_type_local,
                            surface_reelle_bati, nombre_pieces_principales) AS opens_premises,
           row_order = min(row_order) OVER (
               PARTITION BY id_mutation, id_parcelle, code_nature_culture, surface_terrain)
               AS opens_land
    FROM latest
)
SELECT id_mutation, date_publication, first(date_mutation ORDER BY row_order) AS date_mutation,
       first(nature_mutation ORDER BY row_order) AS nature_mutation,
       count(*) FILTER (opens_disposition) AS disposition_count,
       (sum(valeur_fonciere) FILTER (opens_disposition))::DECIMAL(25, 2) AS total_value,
       count(DISTINCT id_parcelle) AS parcel_count, count(DISTINCT code_commune) AS commune_count,
       count(*) FILTER (opens_premises) AS premises_count,
       (sum(surface_reelle_bati) FILTER (opens_premises))::BIGINT AS built_area,
       (sum(surface_terrain) FILTER (opens_land))::DECIMAL(25, 2) AS land_area
FROM marked
GROUP BY id_mutation, date_publication

-- uses: clean_rows, dim_location
WITH offers AS (
    SELECT id_localisation AS position, id_parcelle, adresse_numero, adresse_suffixe,
           adresse_code_voie, NULL::DATE AS first_publication
    FROM dim_location
    UNION ALL
    SELECT row_order, id_parcelle, adresse_numero, adresse_suffixe, adresse_code_voie,
           date_publication
    FROM clean_rows
    WHERE id_parcelle IS NOT NULL
), firsts AS (
    SELECT * FROM offers
    QUALIFY row_number() OVER (
        PARTITION BY id_parcelle, adresse_numero, adresse_suffixe, adresse_code_voie
        ORDER BY first_publication NULLS FIRST, position) = 1
)
SELECT row_number() OVER (ORDER BY first_publication NULLS FIRST, position) AS id_localisation,
       * EXCLUDE (position)
FROM firsts

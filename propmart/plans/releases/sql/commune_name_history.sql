-- uses: clean_rows
WITH prevailing AS (
    SELECT code_commune, date_publication, nom_commune
    FROM clean_rows
    WHERE code_commune IS NOT NULL AND nom_commune IS NOT NULL
    GROUP BY code_commune, date_publication, nom_commune
    QUALIFY row_number() OVER (PARTITION BY code_commune, date_publication
                               ORDER BY count(*) DESC, nom_commune) = 1
), changes AS (
    SELECT * FROM prevailing
    QUALIFY nom_commune IS DISTINCT FROM
            lag(nom_commune) OVER (PARTITION BY code_commune ORDER BY date_publication)
)
SELECT code_commune, nom_commune, date_publication AS valid_from,
       lead(date_publication) OVER in_time AS valid_to, row_number() OVER in_time::INT AS version_no
FROM changes
WINDOW in_time AS (PARTITION BY code_commune ORDER BY date_publication)

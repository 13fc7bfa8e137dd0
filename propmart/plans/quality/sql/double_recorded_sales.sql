-- uses: clean_rows
WITH deeds AS (
    SELECT id_mutation, first(date_mutation ORDER BY row_order) AS date_mutation,
           first(valeur_fonciere ORDER BY row_order) AS valeur_fonciere,
           list_sort(list_distinct(list(id_parcelle))) AS parcels,
           list_sort(list_distinct(flatten(list(
               [lot1_numero, lot2_numero, lot3_numero, lot4_numero, lot5_numero])))) AS lots
    FROM clean_rows
    WHERE id_mutation IS NOT NULL
    GROUP BY id_mutation, date_publication
    QUALIFY date_publication = min(date_publication) OVER (PARTITION BY id_mutation)
)
SELECT id_mutation, min(id_mutation) OVER same AS kept_id, count(*) OVER same AS group_size,
       date_mutation, valeur_fonciere
FROM deeds
WHERE date_mutation IS NOT NULL AND valeur_fonciere > 0 AND parcels != []
WINDOW same AS (PARTITION BY date_mutation, valeur_fonciere, parcels, lots)
QUALIFY group_size > 1

-- uses: clean_rows
WITH versions AS (
    SELECT id_mutation, date_publication, first(date_mutation ORDER BY row_order) AS day,
           first(valeur_fonciere ORDER BY row_order) AS price,
           first(nature_mutation ORDER BY row_order) AS nature,
           list_distinct(list(id_parcelle)) AS parcels,
           row_number() OVER (PARTITION BY id_mutation ORDER BY date_publication) AS number
    FROM clean_rows
    GROUP BY id_mutation, date_publication
)
SELECT later.id_mutation, later.date_publication, earlier.date_publication AS previous_publication,
       earlier.day AS old_date, later.day AS new_date, earlier.price AS old_value,
       later.price AS new_value, earlier.nature AS old_nature, later.nature AS new_nature,
       len(later.parcels) - len(list_intersect(later.parcels, earlier.parcels)) AS parcels_added,
       len(earlier.parcels) - len(list_intersect(later.parcels, earlier.parcels)) AS parcels_removed
FROM versions AS later
JOIN versions AS earlier
  ON earlier.id_mutation = later.id_mutation AND earlier.number = later.number - 1
WHERE old_date IS DISTINCT FROM new_date OR old_value IS DISTINCT FROM new_value
   OR old_nature IS DISTINCT FROM new_nature OR parcels_added + parcels_removed > 0

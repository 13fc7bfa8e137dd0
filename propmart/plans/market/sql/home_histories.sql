-- uses: home_sales
-- Each dated home sale with the same home's sale before it and the date of the one after it.
SELECT *, lag(id_mutation) OVER home AS previous_id, lag(date_mutation) OVER home AS previous_date,
       lag(valeur_fonciere) OVER home AS previous_price, lead(date_mutation) OVER home AS next_date
FROM home_sales
WHERE date_mutation IS NOT NULL
WINDOW home AS (PARTITION BY id_parcelle, code_type_local, surface_reelle_bati
                ORDER BY date_mutation, id_mutation)

-- uses: home_histories
SELECT id_mutation, previous_id, id_parcelle, code_type_local, surface_reelle_bati, date_mutation,
       (date_mutation - previous_date)::INT AS days_held,
       valeur_fonciere::DOUBLE / previous_price AS price_ratio
FROM home_histories
WHERE previous_id IS NOT NULL

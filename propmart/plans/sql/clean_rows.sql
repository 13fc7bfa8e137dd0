-- uses: flat_cells
-- The flat rows cleaned and typed, with the names of their invalid columns.
WITH gathered AS (
    SELECT row_order, date_publication, map(list(column_name), list(cleaned)) AS cell,
           coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (fate = 'invalid'), '')
               AS invalid_columns
    FROM flat_cells
    GROUP BY ALL
)
SELECT row_order,
       date_publication,
       cell['id_mutation'] AS id_mutation,
       cell['date_mutation']::DATE AS date_mutation,
       cell['numero_disposition']::INT AS numero_disposition,
       cell['nature_mutation'] AS nature_mutation,
       cell['valeur_fonciere']::DECIMAL(15, 2) AS valeur_fonciere,
       cell['adresse_numero'] AS adresse_numero,
       cell['adresse_suffixe'] AS adresse_suffixe,
       cell['adresse_nom_voie'] AS adresse_nom_voie,
       cell['adresse_code_voie'] AS adresse_code_voie,
       cell['code_postal'] AS code_postal,
       cell['code_commune'] AS code_commune,
       cell['nom_commune'] AS nom_commune,
       cell['code_departement'] AS code_departement,
       cell['ancien_code_commune'] AS ancien_code_commune,
       cell['ancien_nom_commune'] AS ancien_nom_commune,
       cell['id_parcelle'] AS id_parcelle,
       cell['ancien_id_parcelle'] AS ancien_id_parcelle,
       cell['numero_volume']::INT AS numero_volume,
       cell['lot1_numero'] AS lot1_numero,
       cell['lot1_surface_carrez']::DECIMAL(15, 2) AS lot1_surface_carrez,
       cell['lot2_numero'] AS lot2_numero,
       cell['lot2_surface_carrez']::DECIMAL(15, 2) AS lot2_surface_carrez,
       cell['lot3_numero'] AS lot3_numero,
       cell['lot3_surface_carrez']::DECIMAL(15, 2) AS lot3_surface_carrez,
       cell['lot4_numero'] AS lot4_numero,
       cell['lot4_surface_carrez']::DECIMAL(15, 2) AS lot4_surface_carrez,
       cell['lot5_numero'] AS lot5_numero,
       cell['lot5_surface_carrez']::DECIMAL(15, 2) AS lot5_surface_carrez,
       cell['code_type_local'] AS code_type_local,
       cell['type_local'] AS type_local,
       cell['surface_reelle_bati']::INT AS surface_reelle_bati,
       cell['nombre_pieces_principales']::INT AS nombre_pieces_principales,
       cell['code_nature_culture'] AS code_nature_culture,
       cell['nature_culture'] AS nature_culture,
       cell['code_nature_culture_speciale'] AS code_nature_culture_speciale,
       cell['nature_culture_speciale'] AS nature_culture_speciale,
       cell['surface_terrain']::DECIMAL(15, 2) AS surface_terrain,
       cell['longitude']::DECIMAL(15, 10) AS longitude,
       cell['latitude']::DECIMAL(15, 10) AS latitude,
       invalid_columns
FROM gathered

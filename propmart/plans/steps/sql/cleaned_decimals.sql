-- uses: clean_rows
SELECT row_order, valeur_fonciere, surface_terrain, longitude, latitude FROM clean_rows

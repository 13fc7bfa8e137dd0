-- uses: split_csv_lines, audit_csv_files
WITH kept AS (
    SELECT file_name, line_no,
           map_from_entries([(name, nullif(fields[list_position(names, name)], ''))
                             FOR name IN list_distinct(names)]) AS cell
    FROM split_csv_lines JOIN audit_csv_files USING (file_name)
    WHERE accepted AND NOT is_header AND len(fields) <= len(names)
)
SELECT file_name,
       line_no,
       cell['id_mutation'] AS id_mutation,
       cell['date_mutation'] AS date_mutation,
       cell['numero_disposition'] AS numero_disposition,
       cell['nature_mutation'] AS nature_mutation,
       cell['valeur_fonciere'] AS valeur_fonciere,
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
       cell['numero_volume'] AS numero_volume,
       cell['lot1_numero'] AS lot1_numero,
       cell['lot1_surface_carrez'] AS lot1_surface_carrez,
       cell['lot2_numero'] AS lot2_numero,
       cell['lot2_surface_carrez'] AS lot2_surface_carrez,
       cell['lot3_numero'] AS lot3_numero,
       cell['lot3_surface_carrez'] AS lot3_surface_carrez,
       cell['lot4_numero'] AS lot4_numero,
       cell['lot4_surface_carrez'] AS lot4_surface_carrez,
       cell['lot5_numero'] AS lot5_numero,
       cell['lot5_surface_carrez'] AS lot5_surface_carrez,
       cell['code_type_local'] AS code_type_local,
       cell['type_local'] AS type_local,
       cell['surface_reelle_bati'] AS surface_reelle_bati,
       cell['nombre_pieces_principales'] AS nombre_pieces_principales,
       cell['code_nature_culture'] AS code_nature_culture,
       cell['nature_culture'] AS nature_culture,
       cell['code_nature_culture_speciale'] AS code_nature_culture_speciale,
       cell['nature_culture_speciale'] AS nature_culture_speciale,
       cell['surface_terrain'] AS surface_terrain,
       cell['longitude'] AS longitude,
       cell['latitude'] AS latitude
FROM kept

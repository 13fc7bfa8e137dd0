-- uses: split_csv_lines
WITH files AS (
    SELECT file_name, names,
           count(*) FILTER (NOT is_header AND text = '') AS empty_lines,
           count(*) FILTER (NOT is_header AND text != ''
                            AND (fields IS NULL OR len(fields) > len(names))) AS malformed_lines,
           count(*) FILTER (NOT is_header AND len(fields) < len(names)) AS short_lines,
           count(*) FILTER (NOT is_header AND len(fields) = len(names)) AS full_lines
    FROM split_csv_lines
    GROUP BY ALL
), needs AS (
    SELECT *,
           ['id_mutation', 'date_mutation', 'numero_disposition', 'nature_mutation',
            'valeur_fonciere', 'adresse_numero', 'adresse_suffixe', 'adresse_nom_voie',
            'adresse_code_voie', 'code_postal', 'code_commune', 'nom_commune', 'code_departement',
            'ancien_code_commune', 'ancien_nom_commune', 'id_parcelle', 'ancien_id_parcelle',
            'code_type_local', 'type_local', 'surface_reelle_bati', 'nombre_pieces_principales',
            'code_nature_culture', 'nature_culture', 'code_nature_culture_speciale',
            'nature_culture_speciale', 'surface_terrain', 'longitude', 'latitude']
           || flatten([[replace(name, 'numero', 'surface_carrez'), 'numero_volume']
                       FOR name IN names IF regexp_full_match(name, 'lot[1-5]_numero')])
               AS required,
           list_sort(list_distinct([name FOR name IN required IF NOT list_contains(names, name)]))
               AS missing
    FROM files
)
SELECT file_name, len(names)::INT AS column_count,
       coalesce(array_to_string(missing, ','), '') AS missing_columns, missing = [] AS accepted,
       empty_lines, malformed_lines, short_lines, full_lines
FROM needs

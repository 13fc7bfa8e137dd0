-- uses: flat_cells
WITH pairs AS (
    SELECT key_column, unnest(value_columns) AS value_column
    FROM (VALUES ('id_mutation', ['date_mutation', 'numero_disposition', 'nature_mutation',
                                  'valeur_fonciere', 'id_parcelle']),
                 ('id_parcelle', ['code_commune', 'surface_terrain', 'longitude']),
                 ('code_commune', ['nom_commune', 'code_postal', 'code_departement']),
                 ('adresse_code_voie', ['adresse_nom_voie', 'code_commune']),
                 ('code_nature_culture', ['nature_culture', 'code_nature_culture_speciale']),
                 ('code_type_local', ['type_local'])) AS assumed(key_column, value_columns)
), entries AS (
    SELECT key_column, value_column, k.cleaned AS key, v.cleaned AS value,
           first_value(v.cleaned) OVER (PARTITION BY key_column, value_column, k.cleaned
                                        ORDER BY k.row_order) AS first
    FROM pairs
    JOIN flat_cells AS k ON k.column_name = key_column AND k.cleaned IS NOT NULL
    JOIN flat_cells AS v ON v.column_name = value_column AND v.row_order = k.row_order
), keys AS (
    SELECT key_column, value_column, key, count(DISTINCT value) AS variants,
           count(value) FILTER (value IS DISTINCT FROM first) AS overruled,
           count(first) = 0 AS blank
    FROM entries
    GROUP BY ALL
)
SELECT key_column, value_column, count(key) AS key_count,
       count(*) FILTER (variants > 1) AS conflicting_keys,
       coalesce(sum(overruled), 0)::BIGINT AS overruled_rows,
       count(*) FILTER (blank AND variants > 0) AS fillable_keys
FROM pairs LEFT JOIN keys USING (key_column, value_column)
GROUP BY ALL

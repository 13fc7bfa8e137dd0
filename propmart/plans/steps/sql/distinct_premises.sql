-- uses: raw_rows
SELECT id_mutation, code_type_local, surface_reelle_bati, nombre_pieces_principales,
       min(row_order) AS row_order
FROM raw_rows
GROUP BY ALL

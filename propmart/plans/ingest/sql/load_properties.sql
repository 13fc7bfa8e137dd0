-- uses: checked_properties
SELECT id_bien, code_type_local, surface_reelle_bati, nombre_pieces_principales, id_mutation
FROM checked_properties
WHERE reason IS NULL

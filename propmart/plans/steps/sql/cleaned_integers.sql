-- uses: clean_rows
SELECT row_order, numero_disposition, surface_reelle_bati, nombre_pieces_principales FROM clean_rows

-- uses: clean_rows
SELECT row_order, id_mutation, adresse_nom_voie, code_departement FROM clean_rows

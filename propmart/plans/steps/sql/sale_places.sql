-- uses: placed_sales
SELECT id_mutation, id_parcelle, code_commune, code_departement FROM placed_sales

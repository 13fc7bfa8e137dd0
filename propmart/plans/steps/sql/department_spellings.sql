SELECT DISTINCT code_departement FROM mutation_rows WHERE code_departement != ''

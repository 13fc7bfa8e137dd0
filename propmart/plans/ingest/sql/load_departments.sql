-- uses: checked_departments
SELECT code_departement
FROM checked_departments
WHERE reason IS NULL

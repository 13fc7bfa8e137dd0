-- uses: clean_rows
SELECT row_order, date_publication, id_mutation, id_parcelle,
       CASE WHEN id_mutation IS NULL OR id_parcelle IS NULL THEN 'missing_value' END AS reason
FROM clean_rows

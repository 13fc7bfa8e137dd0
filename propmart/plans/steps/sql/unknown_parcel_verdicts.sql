-- uses: clean_rows
SELECT id_parcelle, row_order, date_publication,
       CASE WHEN id_parcelle IS NOT NULL
             AND id_parcelle NOT IN (SELECT id_parcelle FROM rel_parcelle)
            THEN 'unknown_parent' END AS reason
FROM clean_rows

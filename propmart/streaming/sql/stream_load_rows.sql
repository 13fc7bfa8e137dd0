-- uses: clean_rows
SELECT date_publication,
       CASE WHEN invalid_columns != '' THEN 'invalid_value'
            WHEN id_mutation IS NULL OR id_parcelle IS NULL OR code_commune IS NULL
                THEN 'missing_key'
            WHEN code_commune NOT IN (SELECT code_commune FROM rel_commune) THEN 'unknown_commune'
            ELSE 'accepted' END AS outcome,
       count(*) AS row_count, min(row_order) AS first_row_order, max(row_order) AS last_row_order
FROM clean_rows
GROUP BY date_publication, outcome

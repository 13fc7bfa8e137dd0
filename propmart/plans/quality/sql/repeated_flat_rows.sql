-- uses: raw_rows
WITH packed AS (
    SELECT row_order, date_publication, id_mutation,
           list_value(*COLUMNS(* EXCLUDE (row_order, date_publication))) AS content
    FROM raw_rows
)
SELECT min(row_order) AS first_row_order, max(row_order) AS last_row_order, id_mutation,
       count(*) AS copies, count(DISTINCT date_publication) AS release_count
FROM packed
GROUP BY id_mutation, content
HAVING copies > 1

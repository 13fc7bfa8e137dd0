-- The flat rows as they came, the empty string being null.
SELECT row_order, date_publication, nullif(COLUMNS(* EXCLUDE (row_order, date_publication)), '')
FROM mutation_rows

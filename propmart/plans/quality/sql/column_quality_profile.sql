-- uses: flat_cells
SELECT column_name, count(fate) AS row_count, count(*) FILTER (fate = 'missing') AS missing_count,
       count(*) FILTER (fate = 'nulled') AS nulled_count,
       count(*) FILTER (fate = 'invalid') AS invalid_count,
       count(*) FILTER (fate = 'cut') AS cut_count, count(DISTINCT cleaned) AS distinct_count,
       max(length(raw))::INT AS max_length
FROM (DESCRIBE SELECT * EXCLUDE (row_order, date_publication) FROM mutation_rows)
LEFT JOIN flat_cells USING (column_name)
GROUP BY ALL

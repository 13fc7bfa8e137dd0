SELECT count(*) AS row_count,
       (SELECT count(*) - 2 FROM (DESCRIBE SELECT * FROM mutation_rows))::INT AS column_count
FROM mutation_rows

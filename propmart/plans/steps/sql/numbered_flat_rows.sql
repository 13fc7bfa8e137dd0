-- uses: raw_rows
SELECT row_number() OVER (ORDER BY row_order) AS line, row_order, id_mutation FROM raw_rows

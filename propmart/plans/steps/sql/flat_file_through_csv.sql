-- uses: raw_rows
SELECT row_number() OVER (ORDER BY row_order) AS row_order, * EXCLUDE (row_order, date_publication)
FROM raw_rows

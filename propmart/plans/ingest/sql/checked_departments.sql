-- uses: raw_rows, clean_rows
-- The candidates for the department table, with the reason for rejecting them, if any.
SELECT clean.code_departement, raw.code_departement AS raw_key,
       CASE WHEN row_number() OVER (PARTITION BY clean.code_departement ORDER BY min(row_order)) > 1
            THEN 'duplicate_key' END AS reason
FROM raw_rows AS raw JOIN clean_rows AS clean USING (row_order)
WHERE clean.code_departement IS NOT NULL
GROUP BY clean.code_departement, raw.code_departement

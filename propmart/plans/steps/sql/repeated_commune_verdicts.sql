-- uses: clean_rows
SELECT row_order, date_publication, code_commune,
       CASE WHEN row_order > min(row_order) OVER (PARTITION BY code_commune)
            THEN 'duplicate_key' END AS reason
FROM clean_rows
WHERE code_commune IS NOT NULL

-- uses: raw_rows, clean_rows
-- The candidates for the commune table, with the reason for rejecting them, if any.
WITH candidates AS (
    SELECT clean.*, raw.code_commune AS raw_key
    FROM raw_rows AS raw JOIN clean_rows AS clean USING (row_order)
    WHERE raw.code_commune IS NOT NULL
    QUALIFY row_order = min(row_order) OVER (PARTITION BY raw.code_commune)
), judged AS (
    SELECT *,
           CASE WHEN code_commune IS NULL OR code_departement IS NULL THEN 'missing_value'
           END AS fault
    FROM candidates
)
SELECT *, coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'duplicate_key' END) AS reason
FROM judged
WINDOW rivals AS (PARTITION BY code_commune, fault ORDER BY row_order)

-- uses: raw_rows, clean_rows
-- The candidates for the premises-type table, with the reason for rejecting them, if any.
WITH candidates AS (
    SELECT clean.*, raw.code_type_local AS raw_key
    FROM raw_rows AS raw JOIN clean_rows AS clean USING (row_order)
    WHERE raw.code_type_local IS NOT NULL
    QUALIFY row_order = min(row_order) OVER (PARTITION BY raw.code_type_local)
), judged AS (
    SELECT *,
           CASE WHEN code_type_local IS NULL THEN 'missing_value'
           END AS fault
    FROM candidates
)
SELECT *, coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'duplicate_key' END) AS reason
FROM judged
WINDOW rivals AS (PARTITION BY code_type_local, fault ORDER BY row_order)

-- uses: raw_rows, clean_rows, load_communes
-- The candidates for the parcel table, with the reason for rejecting them, if any.
WITH candidates AS (
    SELECT clean.*, raw.id_parcelle AS raw_key
    FROM raw_rows AS raw JOIN clean_rows AS clean USING (row_order)
    WHERE raw.id_parcelle IS NOT NULL
    QUALIFY row_order = min(row_order) OVER (PARTITION BY raw.id_parcelle)
), judged AS (
    SELECT *,
           CASE WHEN regexp_matches(invalid_columns, 'surface_terrain|longitude|latitude')
                    THEN 'invalid_value'
                WHEN id_parcelle IS NULL OR code_commune IS NULL THEN 'missing_value'
                WHEN code_commune NOT IN (SELECT code_commune FROM load_communes)
                    THEN 'unknown_parent'
           END AS fault
    FROM candidates
)
SELECT *, coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'duplicate_key' END) AS reason
FROM judged
WINDOW rivals AS (PARTITION BY id_parcelle, fault ORDER BY row_order)

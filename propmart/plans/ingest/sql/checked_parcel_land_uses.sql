-- uses: raw_rows, clean_rows, load_parcels, load_land_uses
-- The candidates for the parcel land-use table, with the reason for rejecting them, if any.
WITH candidates AS (
    SELECT clean.*,
           raw.id_parcelle AS raw_key, raw.code_nature_culture AS raw_key2
    FROM raw_rows AS raw JOIN clean_rows AS clean USING (row_order)
    WHERE raw.id_parcelle IS NOT NULL AND raw.code_nature_culture IS NOT NULL
    QUALIFY row_order = min(row_order) OVER (PARTITION BY raw.id_parcelle, raw.code_nature_culture)
), judged AS (
    SELECT *,
           CASE WHEN regexp_matches(invalid_columns, 'surface_terrain')
                    THEN 'invalid_value'
                WHEN id_parcelle IS NULL OR code_nature_culture IS NULL THEN 'missing_value'
                WHEN id_parcelle NOT IN (SELECT id_parcelle FROM load_parcels)
                    THEN 'unknown_parent'
                WHEN code_nature_culture NOT IN (SELECT code_nature_culture FROM load_land_uses)
                    THEN 'unknown_parent'
           END AS fault
    FROM candidates
)
SELECT *, coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'duplicate_key' END) AS reason
FROM judged
WINDOW rivals AS (PARTITION BY id_parcelle, code_nature_culture, fault ORDER BY row_order)

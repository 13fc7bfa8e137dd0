-- uses: lot_entries, clean_rows
-- The candidates for the lot table, with the reason for rejecting them, if any.
WITH judged AS (
    SELECT entry.*, numero_volume, raw_lot AS raw_key,
           CASE WHEN invalid_area OR contains(invalid_columns, 'numero_volume') THEN 'invalid_value'
                WHEN lot_numero IS NULL THEN 'missing_value'
           END AS fault
    FROM lot_entries AS entry JOIN clean_rows USING (row_order)
    QUALIFY row_number() OVER (PARTITION BY raw_lot ORDER BY slot, row_order) = 1
)
SELECT *, coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'duplicate_key' END) AS reason
FROM judged
WINDOW rivals AS (PARTITION BY lot_numero, fault ORDER BY slot, row_order)

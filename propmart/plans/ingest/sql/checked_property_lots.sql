-- uses: raw_rows, lot_entries, checked_properties, load_lots
-- The candidates for the property-lot table, with the reason for rejecting them, if any.
WITH judged AS (
    SELECT id_bien, raw_lot, lot_numero, min((slot, entry.row_order)) AS first_seen,
           CASE WHEN lot_numero IS NULL THEN 'missing_value'
                WHEN property.reason IS NOT NULL
                  OR lot_numero NOT IN (SELECT lot_numero FROM load_lots) THEN 'unknown_parent'
           END AS fault
    FROM lot_entries AS entry
    JOIN raw_rows AS raw USING (row_order)
    JOIN checked_properties AS property ON property.raw_sale = raw.id_mutation
    GROUP BY id_bien, raw_lot, lot_numero, property.reason
)
SELECT *, coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'duplicate_key' END) AS reason
FROM judged
WINDOW rivals AS (PARTITION BY id_bien, lot_numero, fault ORDER BY first_seen)

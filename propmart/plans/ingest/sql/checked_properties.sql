-- uses: raw_rows, clean_rows, load_sales, load_property_types
-- The candidates for the property table, with the reason for rejecting them, if any.
WITH candidates AS (
    SELECT clean.*, raw.id_mutation AS raw_sale
    FROM raw_rows AS raw JOIN clean_rows AS clean USING (row_order)
    WHERE raw.id_mutation IS NOT NULL
    QUALIFY row_order = min(row_order) OVER (
        PARTITION BY raw.id_mutation, raw.code_type_local, raw.surface_reelle_bati,
                     raw.nombre_pieces_principales)
)
SELECT *, row_number() OVER (ORDER BY row_order) AS id_bien,
       CASE WHEN regexp_matches(invalid_columns, 'surface_reelle_bati|nombre_pieces_principales')
                THEN 'invalid_value'
            WHEN id_mutation IS NULL THEN 'missing_value'
            WHEN id_mutation NOT IN (SELECT id_mutation FROM load_sales) THEN 'unknown_parent'
            WHEN code_type_local IS NOT NULL
             AND code_type_local NOT IN (SELECT code_type_local FROM load_property_types)
                THEN 'unknown_parent'
       END AS reason
FROM candidates

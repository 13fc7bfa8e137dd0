-- uses: typed_sale_columns
WITH judged AS (
    SELECT * EXCLUDE (invalid_columns),
           CASE WHEN invalid_columns != '' THEN 'invalid_value'
                WHEN id_mutation IS NULL OR id_parcelle IS NULL THEN 'missing_value'
                WHEN id_parcelle NOT IN (SELECT id_parcelle FROM rel_parcelle) THEN 'unknown_parent'
                WHEN adresse_code_voie IS NOT NULL
                 AND adresse_code_voie NOT IN (SELECT adresse_code_voie FROM rel_voie)
                    THEN 'unknown_parent'
           END AS fault
    FROM typed_sale_columns
)
SELECT * EXCLUDE (fault),
       coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'duplicate_key' END) AS reason
FROM judged
WINDOW rivals AS (PARTITION BY id_mutation, fault ORDER BY row_order)

-- uses: raw_rows
-- One row per flat row and source column: the raw text, the cleaned value as text, and its fate.
WITH cells AS (
    SELECT row_order, date_publication, column_name, raw,
           regexp_replace(raw, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
               AS bare,
           CASE WHEN column_name = 'date_mutation' THEN 'date'
                WHEN column_name IN ('longitude', 'latitude') THEN 'degrees'
                WHEN column_name IN ('valeur_fonciere', 'surface_terrain')
                  OR column_name LIKE '%carrez' THEN 'amount'
                WHEN column_name IN ('numero_disposition', 'numero_volume', 'surface_reelle_bati',
                                     'nombre_pieces_principales') THEN 'integer'
                ELSE 'text' END AS kind,
           CASE WHEN column_name = 'code_departement' THEN 3
                WHEN column_name = 'code_type_local' THEN 5
                WHEN column_name = 'adresse_nom_voie' THEN 150
                WHEN column_name LIKE '%code%' OR column_name LIKE 'adresse%' THEN 10
                WHEN column_name LIKE 'lot%' THEN 20
                WHEN column_name IN ('id_mutation', 'id_parcelle', 'ancien_id_parcelle') THEN 50
                ELSE 100 END AS width
    FROM raw_rows
    UNPIVOT INCLUDE NULLS
        (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_order, date_publication))))
), compact AS (
    SELECT *, translate(bare, ', ' || chr(160), if(kind = 'integer', ',', '.')) AS digits
    FROM cells
), stated AS (
    SELECT *,
           CASE WHEN kind IN ('text', 'date')
                THEN CASE WHEN bare NOT IN ('', 'nan', 'NaN', 'NULL', 'None') THEN bare END
                WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(digits AS DOUBLE))
                THEN if(abs(try_cast(digits AS DOUBLE)) < 1e-20, '0', digits) END AS statement
    FROM compact
), converted AS (
    SELECT *,
           CASE kind
               WHEN 'text' THEN statement[1:width]
               WHEN 'amount' THEN try_cast(statement AS DECIMAL(15, 2))::VARCHAR
               WHEN 'degrees' THEN try_cast(statement AS DECIMAL(15, 10))::VARCHAR
               WHEN 'integer'
                   THEN try_cast(trunc(try_cast(statement AS DOUBLE)) AS INTEGER)::VARCHAR
               WHEN 'date' THEN CASE WHEN regexp_full_match(statement, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                      AND statement >= '0001'
                                     THEN try_cast(statement AS DATE)::VARCHAR END
           END AS cleaned
    FROM stated
)
SELECT row_order, date_publication, column_name, raw, cleaned,
       CASE WHEN raw IS NULL THEN 'missing'
            WHEN statement IS NULL THEN 'nulled'
            WHEN cleaned IS NULL THEN 'invalid'
            WHEN kind = 'text' AND length(statement) > width THEN 'cut'
            ELSE 'kept' END AS fate
FROM converted

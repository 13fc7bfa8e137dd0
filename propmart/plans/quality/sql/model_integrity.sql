WITH departments AS (
    SELECT DISTINCT code_departement FROM rel_commune
), findings (table_name, rule, key_columns, rows_per_value) AS (
    SELECT 'departement', 'primary_key', 'code_departement',
           list(n - 1) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM departments GROUP BY code_departement)
    UNION ALL
    SELECT 'commune', 'primary_key', 'code_commune',
           list(n - 1) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM rel_commune GROUP BY code_commune)
    UNION ALL
    SELECT 'commune', 'foreign_key', 'code_departement', list(n)
    FROM (SELECT count(*) AS n FROM rel_commune
          ANTI JOIN departments USING (code_departement) GROUP BY code_departement)
    UNION ALL
    SELECT 'voie', 'primary_key', 'adresse_code_voie',
           list(n - 1) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM rel_voie GROUP BY adresse_code_voie)
    UNION ALL
    SELECT 'voie', 'foreign_key', 'code_commune', list(n)
    FROM (SELECT count(*) AS n FROM rel_voie
          ANTI JOIN rel_commune USING (code_commune) GROUP BY code_commune)
    UNION ALL
    SELECT 'parcelle', 'primary_key', 'id_parcelle',
           list(n - 1) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM rel_parcelle GROUP BY id_parcelle)
    UNION ALL
    SELECT 'parcelle', 'foreign_key', 'code_commune', list(n)
    FROM (SELECT count(*) AS n FROM rel_parcelle
          ANTI JOIN rel_commune USING (code_commune) GROUP BY code_commune)
    UNION ALL
    SELECT 'ref_nature_culture', 'primary_key', 'code_nature_culture',
           list(n - 1) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM rel_nature_culture GROUP BY code_nature_culture)
    UNION ALL
    SELECT 'parcelle_nature_culture', 'primary_key', 'id_parcelle,code_nature_culture',
           list(n - 1) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM rel_parcelle_culture GROUP BY id_parcelle, code_nature_culture)
    UNION ALL
    SELECT 'parcelle_nature_culture', 'foreign_key', 'id_parcelle', list(n)
    FROM (SELECT count(*) AS n FROM rel_parcelle_culture
          ANTI JOIN rel_parcelle USING (id_parcelle) GROUP BY id_parcelle)
    UNION ALL
    SELECT 'parcelle_nature_culture', 'foreign_key', 'code_nature_culture', list(n)
    FROM (SELECT count(*) AS n FROM rel_parcelle_culture
          ANTI JOIN rel_nature_culture USING (code_nature_culture) GROUP BY code_nature_culture)
    UNION ALL
    SELECT 'ref_type_local', 'primary_key', 'code_type_local',
           list(n - 1) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM rel_type_local GROUP BY code_type_local)
    UNION ALL
    SELECT 'lot', 'primary_key', 'lot_numero',
           list(n - 1) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM rel_lot GROUP BY lot_numero)
    UNION ALL
    SELECT 'mutation', 'primary_key', 'id_mutation',
           list(n - 1) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM rel_mutation GROUP BY id_mutation)
    UNION ALL
    SELECT 'mutation', 'foreign_key', 'id_parcelle', list(n)
    FROM (SELECT count(*) AS n FROM rel_mutation
          ANTI JOIN rel_parcelle USING (id_parcelle) GROUP BY id_parcelle)
    UNION ALL
    SELECT 'mutation', 'foreign_key', 'adresse_code_voie', list(n)
    FROM (SELECT count(*) AS n FROM rel_mutation
          ANTI JOIN rel_voie USING (adresse_code_voie)
          WHERE adresse_code_voie IS NOT NULL GROUP BY adresse_code_voie)
    UNION ALL
    SELECT 'bien', 'primary_key', 'id_bien',
           list(n - 1) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM rel_bien GROUP BY id_bien)
    UNION ALL
    SELECT 'bien', 'foreign_key', 'id_mutation', list(n)
    FROM (SELECT count(*) AS n FROM rel_bien
          ANTI JOIN rel_mutation USING (id_mutation) GROUP BY id_mutation)
    UNION ALL
    SELECT 'bien', 'foreign_key', 'code_type_local', list(n)
    FROM (SELECT count(*) AS n FROM rel_bien
          ANTI JOIN rel_type_local USING (code_type_local)
          WHERE code_type_local IS NOT NULL GROUP BY code_type_local)
    UNION ALL
    SELECT 'lot_bien', 'primary_key', 'id_bien,lot_numero',
           list(n - 1) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM rel_lot_bien GROUP BY id_bien, lot_numero)
    UNION ALL
    SELECT 'lot_bien', 'foreign_key', 'id_bien', list(n)
    FROM (SELECT count(*) AS n FROM rel_lot_bien
          ANTI JOIN rel_bien USING (id_bien) GROUP BY id_bien)
    UNION ALL
    SELECT 'lot_bien', 'foreign_key', 'lot_numero', list(n)
    FROM (SELECT count(*) AS n FROM rel_lot_bien
          ANTI JOIN rel_lot USING (lot_numero) GROUP BY lot_numero)
)
SELECT table_name, rule, key_columns, coalesce(len(rows_per_value), 0) AS bad_values,
       coalesce(list_sum(rows_per_value), 0)::BIGINT AS bad_rows
FROM findings

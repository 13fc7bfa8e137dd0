-- uses: checked_candidates
SELECT table_name, count(raw_key) - count(reason) AS inserted, count(reason) AS skipped
FROM unnest(['departement', 'commune', 'voie', 'parcelle', 'ref_nature_culture',
             'parcelle_nature_culture', 'ref_type_local', 'lot', 'mutation', 'bien', 'lot_bien'])
     AS names(table_name)
LEFT JOIN checked_candidates USING (table_name)
GROUP BY ALL

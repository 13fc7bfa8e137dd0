-- uses: checked_communes, checked_streets, checked_parcels, checked_sales
WITH lost_communes AS (
    SELECT code_commune, ['commune', code_commune, first(reason ORDER BY row_order)] AS cause
    FROM checked_communes
    GROUP BY code_commune
    HAVING bool_and(reason IS NOT NULL)
), lost_parcels AS (
    SELECT id_parcelle,
           first(if(reason = 'unknown_parent', cause, ['parcelle', id_parcelle, reason])
                 ORDER BY row_order) AS parcel_cause
    FROM checked_parcels LEFT JOIN lost_communes USING (code_commune)
    GROUP BY id_parcelle
    HAVING bool_and(reason IS NOT NULL)
), lost_streets AS (
    SELECT adresse_code_voie,
           first(if(reason = 'unknown_parent', cause, ['voie', adresse_code_voie, reason])
                 ORDER BY row_order) AS street_cause
    FROM checked_streets LEFT JOIN lost_communes USING (code_commune)
    GROUP BY adresse_code_voie
    HAVING bool_and(reason IS NOT NULL)
), blamed AS (
    SELECT valeur_fonciere,
           if(reason = 'unknown_parent', coalesce(parcel_cause, street_cause),
              ['mutation', NULL, reason]) AS cause
    FROM checked_sales
    LEFT JOIN lost_parcels USING (id_parcelle)
    LEFT JOIN lost_streets USING (adresse_code_voie)
    WHERE reason IS NOT NULL
)
SELECT cause[1] AS cause_table, cause[2] AS cause_key, cause[3] AS reason, count(*) AS lost_sales,
       sum(valeur_fonciere)::DECIMAL(25, 2) AS lost_value
FROM blamed
GROUP BY cause

-- The stored sales whose parcel and commune are known.
SELECT sale.*, longitude, latitude, code_commune, nom_commune, code_departement
FROM rel_mutation AS sale
JOIN rel_parcelle USING (id_parcelle)
JOIN rel_commune USING (code_commune)

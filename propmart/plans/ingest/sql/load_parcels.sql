-- uses: checked_parcels
SELECT id_parcelle, ancien_id_parcelle, surface_terrain, longitude, latitude, code_commune
FROM checked_parcels
WHERE reason IS NULL

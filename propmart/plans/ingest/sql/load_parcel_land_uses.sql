-- uses: checked_parcel_land_uses
SELECT id_parcelle, code_nature_culture, surface_terrain AS surface_nature_culture
FROM checked_parcel_land_uses
WHERE reason IS NULL

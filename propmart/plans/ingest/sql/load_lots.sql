-- uses: checked_lots
SELECT lot_numero, numero_volume, surface_carrez
FROM checked_lots
WHERE reason IS NULL

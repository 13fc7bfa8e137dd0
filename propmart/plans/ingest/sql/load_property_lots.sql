-- uses: checked_property_lots
SELECT id_bien, lot_numero
FROM checked_property_lots
WHERE reason IS NULL

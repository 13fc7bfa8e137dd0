-- uses: checked_land_uses
SELECT code_nature_culture, nature_culture, code_nature_culture_speciale, nature_culture_speciale
FROM checked_land_uses
WHERE reason IS NULL

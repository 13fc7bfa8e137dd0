-- uses: flat_cells
-- One row per filled lot slot of a flat row.
SELECT number.row_order, number.column_name[4]::INT AS slot, number.raw AS raw_lot,
       number.cleaned AS lot_numero, area.cleaned::DECIMAL(15, 2) AS surface_carrez,
       area.fate = 'invalid' AS invalid_area
FROM flat_cells AS number
JOIN flat_cells AS area
  ON area.row_order = number.row_order
 AND area.column_name = replace(number.column_name, 'numero', 'surface_carrez')
WHERE number.column_name LIKE 'lot%numero' AND number.raw IS NOT NULL

-- uses: raw_rows
SELECT *
FROM (SELECT row_order, unnest([1, 2, 3, 4, 5]) AS slot,
             unnest(list_value(*COLUMNS('lot._numero'))) AS lot_numero,
             unnest(list_value(*COLUMNS('lot._surface_carrez'))) AS surface_carrez
      FROM raw_rows)
WHERE lot_numero IS NOT NULL

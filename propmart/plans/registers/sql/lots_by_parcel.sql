-- uses: clean_rows, lot_entries
SELECT id_parcelle, lot_numero, count(DISTINCT id_mutation) AS sale_count,
       min(date_mutation) AS first_date, max(date_mutation) AS last_date,
       first(surface_carrez ORDER BY row_order DESC, slot) FILTER (surface_carrez IS NOT NULL)
           AS surface_carrez
FROM lot_entries JOIN clean_rows USING (row_order)
WHERE id_parcelle IS NOT NULL AND lot_numero IS NOT NULL
GROUP BY ALL

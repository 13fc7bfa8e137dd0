-- uses: all_sold_parcels
SELECT DISTINCT * FROM all_sold_parcels

-- uses: dim_time, dim_location, dim_property, dim_land_use, fact_rows
SELECT *
FROM (VALUES ('DIM_TEMPS', (SELECT count(*) FROM dim_time)),
             ('DIM_LOCALISATION', (SELECT count(*) FROM dim_location)),
             ('DIM_BIEN', (SELECT count(*) FROM dim_property)),
             ('DIM_NATURE_CULTURE', (SELECT count(*) FROM dim_land_use)),
             ('FAIT_TRANSACTION', (SELECT count(*) FROM fact_rows))) AS star(table_name, row_count)

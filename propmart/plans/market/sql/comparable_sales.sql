-- uses: home_sales
WITH points AS (
    SELECT id_mutation, code_type_local, date_mutation, m2_price, radians(longitude) AS lon,
           radians(latitude) AS lat, floor(latitude * 100) AS band
    FROM home_sales JOIN rel_parcelle USING (id_parcelle)
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
), searches AS (
    SELECT * REPLACE (unnest([band - 1, band, band + 1]) AS band) FROM points
), pairs AS (
    SELECT sale.id_mutation, other.id_mutation AS comparable_id, other.date_mutation,
           other.m2_price,
           round(2 * 6371000 * asin(sqrt(least(1,
               sin((other.lat - sale.lat) / 2) ** 2
               + cos(sale.lat) * cos(other.lat) * sin((other.lon - sale.lon) / 2) ** 2))))::INT
               AS distance_m
    FROM searches AS sale JOIN points AS other USING (code_type_local, band)
    WHERE sale.date_mutation - other.date_mutation BETWEEN 1 AND 365
)
SELECT id_mutation,
       row_number() OVER (PARTITION BY id_mutation
                          ORDER BY distance_m, date_mutation DESC, comparable_id)::INT
           AS comparable_rank,
       comparable_id, distance_m, m2_price AS comparable_m2_price
FROM pairs
WHERE distance_m <= 500
QUALIFY comparable_rank <= 5

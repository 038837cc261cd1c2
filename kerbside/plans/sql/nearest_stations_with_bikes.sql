WITH
-- include reporting_stations
, pairs AS (
    SELECT a.id, a.lon, a.lat, b.id AS other_id, b.lon AS other_lon, b.lat AS other_lat,
           b.free_bikes AS other_free_bikes
    FROM reporting_stations a
    JOIN reporting_stations b ON a.id <> b.id AND b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE b.status = 'OPEN' AND b.free_bikes > 0
),
-- include measured_pairs
SELECT id,
       (row_number() OVER (PARTITION BY id ORDER BY round(distance_m, 3), other_id))::INT AS place,
       other_id, distance_m, other_free_bikes
FROM measured_pairs
WHERE distance_m <= 1000
QUALIFY place <= 3

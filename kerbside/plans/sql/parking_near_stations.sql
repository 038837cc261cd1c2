WITH
-- include map_stations, map_parking
, pairs AS (
    SELECT s.id, s.lon, s.lat, r.id AS rack, r.lon AS other_lon, r.lat AS other_lat, plazas
    FROM map_stations s
    JOIN map_parking r ON r.lat BETWEEN s.lat - 0.01 AND s.lat + 0.01
),
-- include measured_pairs
SELECT s.id, count(rack) AS racks, coalesce(sum(plazas), 0)::BIGINT AS spaces,
       first(rack ORDER BY round(distance_m, 3), rack) AS nearest_rack,
       first(distance_m ORDER BY round(distance_m, 3), rack) AS nearest_m
FROM map_stations s
LEFT JOIN measured_pairs p ON p.id = s.id AND distance_m <= 300
GROUP BY s.id

WITH RECURSIVE
-- include map_stations
, pairs AS (
    SELECT a.id, a.lon, a.lat, b.id AS other_id, b.lon AS other_lon, b.lat AS other_lat
    FROM map_stations a
    JOIN map_stations b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
),
-- include measured_pairs
, links AS (
    SELECT id, other_id FROM measured_pairs WHERE distance_m <= 400
), reached(id, origin) AS (
    SELECT id, id FROM map_stations
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (id) WHERE origin < other_id
)
SELECT id, cluster_id, count(*) OVER members AS cluster_size,
       coalesce(sum(free_bikes) OVER members, 0)::BIGINT AS cluster_free_bikes, neighbours
FROM map_stations
JOIN (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id) USING (id)
JOIN (SELECT id, count(*) - 1 AS neighbours FROM links GROUP BY id) USING (id)
WINDOW members AS (PARTITION BY cluster_id)

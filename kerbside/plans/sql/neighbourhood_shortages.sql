WITH
-- include trusted_rows, trusted_ticks
, places AS (
    SELECT id, longitude AS lon, latitude AS lat
    FROM trusted_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
), pairs AS (
    SELECT a.id, a.lon, a.lat, b.id AS other_id, b.lon AS other_lon, b.lat AS other_lat
    FROM places a
    JOIN places b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
),
-- include measured_pairs
, relieved AS (
    SELECT DISTINCT near.id, tick, true AS has_bikes
    FROM measured_pairs near
    JOIN trusted_ticks other ON other.id = near.other_id
    WHERE distance_m <= 400 AND free_bikes > 0
)
SELECT id, count(*) AS ticks, count(*) FILTER (free_bikes = 0) AS empty_ticks,
       count(*) - count(has_bikes) AS stranded_ticks,
       (count(*) - count(has_bikes)) / count(*) AS stranded_share
FROM trusted_ticks
LEFT JOIN relieved USING (id, tick)
GROUP BY id

WITH series AS (
    SELECT id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, free_bikes, longitude, latitude
    FROM station_status
    WHERE id IS NOT NULL AND free_bikes >= 0
    QUALIFY row_number() OVER (PARTITION BY id, hour_start ORDER BY ts DESC, seq DESC) = 1
), places AS (
    SELECT id, arg_max(longitude, hour_start) AS lon, arg_max(latitude, hour_start) AS lat
    FROM series
    GROUP BY id
), pairs AS (
    SELECT a.id AS id_a, a.lon, a.lat, b.id AS id_b, b.lon AS other_lon, b.lat AS other_lat
    FROM places a
    JOIN places b ON a.id < b.id AND b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
),
-- include measured_pairs
SELECT id_a, id_b, distance_m, count(*) AS shared_hours,
       CASE WHEN count(DISTINCT a.free_bikes) > 1 AND count(DISTINCT b.free_bikes) > 1
            THEN corr(a.free_bikes, b.free_bikes) END AS correlation
FROM measured_pairs
JOIN series a ON a.id = id_a
JOIN series b ON b.id = id_b AND b.hour_start = a.hour_start
WHERE distance_m <= 500
GROUP BY ALL
HAVING shared_hours >= 12

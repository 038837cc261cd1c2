WITH kept AS (
    SELECT seq, estado, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, location.coordinates AS line
    FROM traffic_status
    WHERE estado >= 0 AND idtramo <> 0
    QUALIFY row_number() OVER (PARTITION BY idtramo, hour_start ORDER BY ts DESC, seq DESC) = 1
), pairs AS (
    SELECT *, a[1] AS lon, a[2] AS lat, b[1] AS other_lon, b[2] AS other_lat
    FROM (SELECT seq, estado, hour_start, unnest(line[:-2]) AS a, unnest(line[2:]) AS b FROM kept)
),
-- include measured_pairs
SELECT hour_start, count(DISTINCT seq) AS segments,
       count(DISTINCT seq) FILTER (estado >= 1) AS hindered_segments, sum(distance_m) AS total_m,
       coalesce(sum(distance_m) FILTER (estado >= 1), 0) AS hindered_m,
       hindered_m / nullif(total_m, 0) AS hindered_share
FROM measured_pairs
GROUP BY hour_start

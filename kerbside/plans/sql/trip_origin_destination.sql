WITH used AS (
    SELECT start_id, end_id, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds,
           hour(started_at AT TIME ZONE 'UTC') AS start_hour
    FROM (SELECT DISTINCT ON (trip_id) * FROM trips)
    WHERE start_id IS NOT NULL AND end_id IS NOT NULL AND ended_at > started_at
), routes AS (
    SELECT start_id, end_id, count(*) AS trip_count, median(seconds) AS median_seconds
    FROM used GROUP BY ALL
), peaks AS (
    SELECT start_id, end_id, first(start_hour ORDER BY started DESC, start_hour) AS peak_hour
    FROM (SELECT start_id, end_id, start_hour, count(*) AS started FROM used GROUP BY ALL)
    GROUP BY ALL
), places AS (
    SELECT id, radians(longitude) AS lon, radians(latitude) AS lat
    FROM station_status
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
)
SELECT r.start_id, r.end_id, r.trip_count,
       r.trip_count / sum(r.trip_count) OVER (PARTITION BY r.start_id) AS share,
       r.trip_count - coalesce(back.trip_count, 0) AS net_trips,
       r.median_seconds, p.peak_hour::INTEGER AS peak_hour,
       2 * 6371008.8 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) AS distance_m
FROM routes r
JOIN peaks p ON p.start_id = r.start_id AND p.end_id = r.end_id
LEFT JOIN routes back ON back.start_id = r.end_id AND back.end_id = r.start_id
LEFT JOIN places a ON a.id = r.start_id
LEFT JOIN places b ON b.id = r.end_id

WITH points AS (
    SELECT 'stations' AS layer, id AS entity, seq, ts,
           TRY_CAST(trim(split_part(location, ',', 2)) AS DOUBLE) AS lon,
           TRY_CAST(trim(split_part(location, ',', 1)) AS DOUBLE) AS lat
    FROM station_status
    WHERE len(string_split(location, ',')) = 2
    UNION ALL
    SELECT 'counters', punto_medida, seq, ts, location[1], location[2]
    FROM counter_readings WHERE len(location) = 2
    UNION ALL
    SELECT 'parking', id, seq, ts, location[1], location[2]
    FROM parking_status WHERE len(location) = 2
)
SELECT layer, min(seq) AS first_seq, entity, lon, lat, count(*) AS observations,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM points
WHERE entity IS NOT NULL AND isfinite(lon) AND isfinite(lat)
GROUP BY ALL

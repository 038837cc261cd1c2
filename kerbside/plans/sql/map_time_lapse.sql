WITH frames AS (
    SELECT moment AT TIME ZONE 'UTC' AS frame_at,
           (moment - INTERVAL 7 MONTH) AT TIME ZONE 'UTC' AS since
    FROM generate_series(
        TIMESTAMP '2020-09-29 12:00:00', TIMESTAMP '2020-09-30 12:00:00', INTERVAL 1 HOUR
    ) moments(moment)
)
SELECT frame_at, id, ts, free_bikes, empty_slots, ts < frame_at - INTERVAL 7 MINUTE AS is_stale
FROM frames
JOIN station_status ON ts BETWEEN since AND frame_at
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY frame_at, id ORDER BY ts DESC, seq DESC) = 1

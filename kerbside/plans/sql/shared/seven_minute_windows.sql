seven_minute_windows AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(ahead) AS window_end
    FROM station_status, (VALUES (5), (10)) steps(ahead)
    WHERE ts >= window_end - INTERVAL 7 MINUTE
)

map_stations AS (
    SELECT *, longitude AS lon, latitude AS lat
    FROM station_status
    WHERE id IS NOT NULL AND ts BETWEEN '2020-02-29 12:00:00+00' AND '2020-09-30 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
)

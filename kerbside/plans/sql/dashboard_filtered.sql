WITH matching AS (
    FROM station_status WHERE status = 'OPEN' AND banking AND ts <= '2020-09-30 12:00:00+00'
), gauge_rows AS (
    FROM matching WHERE ts >= '2020-09-30 11:55:00+00'
), panel_rows AS (
    FROM matching WHERE ts >= '2020-09-30 11:53:00+00'
),
-- include station_panels
SELECT * FROM station_panels
UNION ALL
SELECT 'map_stations', id, free_bikes
FROM matching
WHERE id IS NOT NULL AND ts >= '2020-02-29 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1

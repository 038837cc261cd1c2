WITH panel_rows AS (
    FROM station_status_v1 WHERE ts BETWEEN '2020-09-30 11:51:00+00' AND '2020-09-30 12:00:00+00'
), gauge_rows AS (
    FROM panel_rows
),
-- include station_panels
SELECT * FROM station_panels
UNION ALL
SELECT 'map_stations', seq::VARCHAR, free_bikes FROM panel_rows
UNION ALL
SELECT 'map_traffic', seq::VARCHAR, estado
FROM traffic_status
WHERE ts BETWEEN '2020-09-30 11:51:00+00' AND '2020-09-30 12:00:00+00'

WITH gauge_rows AS (
    FROM station_status WHERE ts BETWEEN '2020-09-30 11:55:00+00' AND '2020-09-30 12:00:00+00'
), panel_rows AS (
    FROM station_status WHERE ts BETWEEN '2020-09-30 11:53:00+00' AND '2020-09-30 12:00:00+00'
),
-- include station_panels, map_stations, map_traffic, map_counters
SELECT *,
       CASE WHEN amount < 0 THEN NULL
            WHEN panel = 'empty_slots_total'
            THEN CASE WHEN amount < 1000 THEN 'red' WHEN amount < 2000 THEN 'yellow' ELSE 'green' END
            WHEN panel = 'free_bikes_total'
            THEN CASE WHEN amount < 2000 THEN 'green' WHEN amount < 6000 THEN 'yellow' ELSE 'red' END
       END AS band
FROM station_panels
UNION ALL SELECT 'map_stations', id, free_bikes, NULL FROM map_stations
UNION ALL SELECT 'map_traffic', idtramo::VARCHAR, estado, NULL FROM map_traffic
UNION ALL SELECT 'map_counters', punto_medida, intensidad, NULL FROM map_counters

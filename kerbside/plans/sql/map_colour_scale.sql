WITH
-- include map_stations, map_counters
SELECT *, min(metric) OVER (PARTITION BY layer) AS lo, max(metric) OVER (PARTITION BY layer) AS hi,
       (metric - lo) / greatest(hi - lo, 1) AS shade
FROM (
    SELECT 'stations' AS layer, id AS entity, free_bikes AS metric FROM map_stations
    UNION ALL
    SELECT 'counters', punto_medida, intensidad FROM map_counters
)

WITH clock AS (SELECT max(ts) AS as_of FROM station_status),
all_stations AS (
    SELECT *, 1 AS table_no FROM station_status
    UNION ALL BY NAME
    SELECT *, 2 AS table_no FROM station_status_v1
), counts AS (
    SELECT name, ts >= as_of - INTERVAL 5 MINUTES AS on_gauge,
           unnest(['empty_slots', 'free_bikes']) AS metric,
           unnest([empty_slots, free_bikes]) AS value
    FROM all_stations, clock WHERE ts BETWEEN as_of - INTERVAL 7 MINUTES AND as_of
), figures AS (
    SELECT metric, coalesce(sum(value) FILTER (on_gauge), 0) AS total, avg(value) AS mean
    FROM (VALUES ('empty_slots'), ('free_bikes')) metrics (metric) LEFT JOIN counts USING (metric)
    GROUP BY metric
), observations AS (
    SELECT 'map_stations' AS panel, id AS item, free_bikes AS amount, ts, seq, table_no,
           [[longitude, latitude]] AS coordinates, name AS label, empty_slots
    FROM all_stations
    UNION ALL BY NAME
    SELECT 'map_traffic' AS panel, idtramo::VARCHAR AS item, estado AS amount, ts, seq,
           location.coordinates, denominacion AS label, modified,
           CASE WHEN estado >= 1 THEN '#FF0000' WHEN estado = 0 THEN '#40d01f' END AS colour
    FROM traffic_status
    UNION ALL BY NAME
    SELECT 'map_counters' AS panel, punto_medida AS item, intensidad AS amount, ts, seq,
           [location] AS coordinates, punto_medida AS label, modified
    FROM counter_readings
), drawn AS (
    SELECT observations.* FROM observations, clock
    WHERE item IS NOT NULL AND ts BETWEEN as_of - INTERVAL 7 MONTHS AND as_of
    QUALIFY row_number() OVER (PARTITION BY panel, item ORDER BY ts DESC, seq DESC, table_no) = 1
), panels AS (
    SELECT metric || '_total' AS panel, 'all' AS item, total::DOUBLE AS amount, CASE
        WHEN total < 0 THEN NULL
        WHEN metric = 'empty_slots' THEN if(total < 1000, 'red', if(total < 2000, 'yellow', 'green'))
        ELSE if(total < 2000, 'green', if(total < 6000, 'yellow', 'red')) END AS band
    FROM figures
    UNION ALL BY NAME
    SELECT metric || '_avg' AS panel, 'all' AS item, mean AS amount FROM figures
    UNION ALL BY NAME
    SELECT 'top_' || metric AS panel, name AS item, coalesce(sum(value), 0)::DOUBLE AS amount
    FROM counts WHERE name IS NOT NULL GROUP BY metric, name
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY amount DESC, name) <= 5
    UNION ALL BY NAME
    SELECT *, CASE WHEN panel <> 'map_traffic' THEN
        (amount - min(amount) OVER layer) / greatest(max(amount) OVER layer - min(amount) OVER layer, 1)
        END AS shade
    FROM drawn WINDOW layer AS (PARTITION BY panel)
)
SELECT panel, item, as_of, amount, band, ts, coordinates, label, empty_slots, modified, colour, shade
FROM panels, clock

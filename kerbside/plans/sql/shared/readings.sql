readings AS (
    SELECT 'stations' AS layer, 'station_status' AS table_name, id AS entity, seq, ts, modified,
           free_bikes AS metric, [[longitude, latitude]] AS line
    FROM station_status
    UNION ALL
    SELECT 'traffic', 'traffic_status', idtramo::VARCHAR, seq, ts, modified, estado,
           location.coordinates
    FROM traffic_status
    UNION ALL
    SELECT 'counters', 'counter_readings', punto_medida, seq, ts, modified, intensidad, [location]
    FROM counter_readings
    UNION ALL
    SELECT 'parking', 'parking_status', id, seq, ts, NULL, plazas, [location]
    FROM parking_status
)

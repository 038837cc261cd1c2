SELECT *
FROM (
    SELECT 'stations' AS layer, seq, ts, name AS label, empty_slots, free_bikes, NULL AS estado,
           NULL AS modified, [[longitude, latitude]] AS coordinates
    FROM station_status
    UNION ALL
    SELECT 'traffic', seq, ts, denominacion, NULL, NULL, estado, modified, location.coordinates
    FROM traffic_status
)
WHERE ts BETWEEN '2020-09-30 11:51:00+00' AND '2020-09-30 12:00:00+00'

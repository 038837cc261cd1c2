SELECT 'station_status' AS table_name, * FROM station_status
UNION ALL BY NAME
SELECT 'station_status_v1' AS table_name, * FROM station_status_v1

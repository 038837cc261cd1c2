WITH recent AS (
    FROM station_status WHERE ts BETWEEN '2020-09-30 11:53:00+00' AND '2020-09-30 12:00:00+00'
)
SELECT 'empty_slots' AS metric, count(empty_slots) AS observations,
       avg(empty_slots) AS mean_value, avg(empty_slots) / 100 AS fraction
FROM recent
UNION ALL
SELECT 'free_bikes', count(free_bikes), avg(free_bikes), avg(free_bikes) / 100 FROM recent

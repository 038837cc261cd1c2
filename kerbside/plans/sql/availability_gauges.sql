WITH recent AS (
    FROM station_status WHERE ts BETWEEN '2020-09-30 11:55:00+00' AND '2020-09-30 12:00:00+00'
)
SELECT 'empty_slots' AS metric, coalesce(sum(empty_slots), 0)::BIGINT AS total,
       count(empty_slots) AS observations,
       CASE WHEN total >= 2000 THEN 'green' WHEN total >= 1000 THEN 'yellow'
            WHEN total >= 0 THEN 'red' END AS band
FROM recent
UNION ALL
SELECT 'free_bikes', coalesce(sum(free_bikes), 0)::BIGINT AS total, count(free_bikes),
       CASE WHEN total >= 6000 THEN 'red' WHEN total >= 2000 THEN 'yellow'
            WHEN total >= 0 THEN 'green' END
FROM recent

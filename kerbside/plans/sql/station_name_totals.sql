SELECT name, count(*) AS observations, count(DISTINCT id) AS stations,
       coalesce(sum(free_bikes), 0)::BIGINT AS free_bikes,
       coalesce(sum(empty_slots), 0)::BIGINT AS empty_slots
FROM station_status
WHERE name IS NOT NULL
GROUP BY name

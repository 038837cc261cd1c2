SELECT (row_number() OVER (ORDER BY total DESC, name))::INT AS place, name, total AS empty_slots
FROM (
    SELECT name, coalesce(sum(empty_slots), 0)::BIGINT AS total
    FROM station_status
    WHERE name IS NOT NULL AND ts BETWEEN '2020-09-30 11:53:00+00' AND '2020-09-30 12:00:00+00'
    GROUP BY name
)
QUALIFY place <= 5

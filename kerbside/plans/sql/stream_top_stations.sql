WITH
-- include seven_minute_windows
SELECT window_end, metric,
       (row_number() OVER (PARTITION BY window_end, metric ORDER BY total DESC, name))::INT AS place,
       name, total
FROM (
    SELECT window_end, 'free_bikes' AS metric, name, coalesce(sum(free_bikes), 0)::BIGINT AS total
    FROM seven_minute_windows GROUP BY ALL
    UNION ALL
    SELECT window_end, 'empty_slots', name, coalesce(sum(empty_slots), 0)::BIGINT
    FROM seven_minute_windows GROUP BY ALL
)
WHERE name IS NOT NULL
QUALIFY place <= 5

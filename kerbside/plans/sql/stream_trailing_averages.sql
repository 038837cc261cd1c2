WITH
-- include seven_minute_windows
SELECT window_end, count(*) AS observations, avg(empty_slots) AS empty_slots_avg,
       avg(free_bikes) AS free_bikes_avg
FROM seven_minute_windows
GROUP BY window_end

WITH seen AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(ahead) AS tick,
           ts >= tick - INTERVAL 5 MINUTE AS on_gauge
    FROM station_status, (VALUES (0), (5), (10)) steps(ahead)
    WHERE ts BETWEEN tick - INTERVAL 7 MINUTE AND tick
)
SELECT tick, count(*) AS observations,
       coalesce(sum(empty_slots) FILTER (on_gauge), 0)::BIGINT AS empty_slots_total,
       coalesce(sum(free_bikes) FILTER (on_gauge), 0)::BIGINT AS free_bikes_total,
       avg(empty_slots) AS empty_slots_avg, avg(free_bikes) AS free_bikes_avg
FROM seen
GROUP BY tick

WITH instants AS (
    SELECT id, ts, arg_max(free_bikes, seq) AS free_bikes
    FROM station_status WHERE id IS NOT NULL AND free_bikes >= 0 GROUP BY ALL
), steps AS (
    SELECT id, ts, lag(ts) OVER history AS since, free_bikes - lag(free_bikes) OVER history AS change
    FROM instants WINDOW history AS (PARTITION BY id ORDER BY ts)
    QUALIFY epoch_us(ts) - epoch_us(since) <= 900e6
), listed AS (
    SELECT DISTINCT ON (trip_id) * FROM trips
), trip_events AS (
    SELECT start_id AS id, started_at AS moment, 1 AS rental FROM listed
    UNION ALL
    SELECT end_id, ended_at, 0 FROM listed
), per_step AS (
    SELECT coalesce(s.id, e.id) AS id, s.ts AS step_end, s.change,
           time_bucket(INTERVAL 1 HOUR, coalesce(s.ts, e.moment)) AS hour_start,
           count(*) FILTER (rental = 1) AS taken, count(*) FILTER (rental = 0) AS docked
    FROM steps s
    FULL JOIN (FROM trip_events WHERE id IS NOT NULL AND moment IS NOT NULL) e
        ON e.id = s.id AND e.moment > s.since AND e.moment <= s.ts
    GROUP BY ALL
)
SELECT id, hour_start, count(change) AS step_count,
       sum(greatest(-change, 0))::BIGINT AS bikes_taken,
       sum(greatest(change, 0))::BIGINT AS bikes_returned,
       sum(if(step_end IS NULL, 0, taken))::BIGINT AS rentals,
       sum(if(step_end IS NULL, 0, docked))::BIGINT AS returns,
       sum(if(step_end IS NULL, taken + docked, 0))::BIGINT AS unobserved_events,
       sum(greatest(change + taken - docked, 0))::BIGINT AS bikes_added,
       sum(greatest(docked - taken - change, 0))::BIGINT AS bikes_removed
FROM per_step GROUP BY ALL

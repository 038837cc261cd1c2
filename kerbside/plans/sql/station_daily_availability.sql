WITH spans AS (
    SELECT id, free_bikes, empty_slots, ts AT TIME ZONE 'UTC' AS since,
           least(lead(ts) OVER (PARTITION BY id ORDER BY ts, seq), ts + INTERVAL 15 MINUTE)
               AT TIME ZONE 'UTC' AS until
    FROM station_status
    WHERE id IS NOT NULL AND free_bikes >= 0 AND empty_slots >= 0
), held AS (
    SELECT *, since::DATE + ahead AS obs_date,
           epoch(least(until, obs_date + INTERVAL 1 DAY) - greatest(since, obs_date)) AS duration
    FROM spans, (VALUES (0), (1)) steps(ahead)
)
SELECT id, obs_date, sum(duration) AS covered_seconds,
       coalesce(sum(duration) FILTER (free_bikes = 0), 0) AS empty_seconds,
       coalesce(sum(duration) FILTER (empty_slots = 0), 0) AS full_seconds,
       sum(duration * free_bikes) / sum(duration) AS mean_free_bikes
FROM held
WHERE duration > 0
GROUP BY ALL

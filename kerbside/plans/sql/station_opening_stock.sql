WITH
-- include trusted_rows
, observed_days AS (
    SELECT id, (ts AT TIME ZONE 'UTC')::DATE AS obs_date,
           first(free_bikes ORDER BY ts, seq) AS opening, min(free_bikes) AS lowest,
           max(free_bikes) AS highest, max(free_bikes + empty_slots) AS day_docks
    FROM trusted_rows
    GROUP BY ALL
    HAVING count(DISTINCT time_bucket(INTERVAL 1 HOUR, ts)) >= 12
), swings AS (
    SELECT id, obs_date, opening, opening - lowest AS fall, highest - opening AS rise,
           arg_max(day_docks, obs_date) OVER (PARTITION BY id) AS docks
    FROM observed_days
)
SELECT id, docks, count(DISTINCT obs_date) AS days, avg(opening) AS mean_opening,
       avg(fall) AS mean_fall, avg(rise) AS mean_rise,
       least(greatest(floor(median(edge::DOUBLE)), 0), docks)::BIGINT AS opening_bikes
FROM (SELECT *, unnest([fall, docks - rise]) AS edge FROM swings)
GROUP BY id, docks

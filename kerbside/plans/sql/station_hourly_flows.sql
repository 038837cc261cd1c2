WITH kept AS (
    SELECT id, ts, arg_max(free_bikes, seq) AS bikes
    FROM station_status
    WHERE id IS NOT NULL AND free_bikes >= 0
    GROUP BY ALL
), steps AS (
    SELECT id, ts, bikes - lag(bikes) OVER history AS change
    FROM kept
    WINDOW history AS (PARTITION BY id ORDER BY ts)
    QUALIFY epoch(ts - lag(ts) OVER history) <= 900
)
SELECT id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS step_count,
       coalesce(-sum(change) FILTER (change < 0), 0)::BIGINT AS bikes_taken,
       coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS bikes_returned,
       sum(change)::BIGINT AS net_change
FROM steps
GROUP BY ALL

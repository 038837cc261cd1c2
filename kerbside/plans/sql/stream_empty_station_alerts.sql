WITH changes AS (
    SELECT seq, id, ts, free_bikes
    FROM station_status
    WHERE id IS NOT NULL AND free_bikes >= 0
    QUALIFY (free_bikes = 0) <> (lag(free_bikes, 1, 1) OVER (PARTITION BY id ORDER BY ts, seq) = 0)
)
SELECT seq, id, ts, CASE free_bikes WHEN 0 THEN 'ran_empty' ELSE 'refilled' END AS alert, free_bikes,
       CASE WHEN free_bikes > 0 THEN epoch(ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq))
       END AS empty_seconds
FROM changes

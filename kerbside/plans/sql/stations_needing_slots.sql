WITH kept AS (
    FROM station_status
    WHERE id IS NOT NULL AND status = 'OPEN' AND free_bikes >= 0 AND empty_slots >= 0
      AND free_bikes + empty_slots > 0
    QUALIFY row_number() OVER (
        PARTITION BY id, time_bucket(INTERVAL 5 MINUTE, ts) ORDER BY ts DESC, seq DESC
    ) = 1
), totals AS (
    SELECT id, arg_max(free_bikes + empty_slots, ts) AS docks, count(*) AS samples,
           count(*) FILTER (empty_slots = 0) AS full_samples,
           count(DISTINCT (ts AT TIME ZONE 'UTC')::DATE) FILTER (empty_slots = 0) AS full_days
    FROM kept
    GROUP BY id
)
SELECT id, row_number() OVER (ORDER BY full_samples DESC, full_days DESC, id) AS place,
       * EXCLUDE (id), full_samples / samples AS full_share
FROM totals

SELECT id, tick, ts AS observed_at, free_bikes, empty_slots,
       ts <= tick - INTERVAL 5 MINUTE AS is_carried
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(5 * ahead) AS tick
    FROM station_status, range(0, 8) steps(ahead)
    WHERE id IS NOT NULL AND free_bikes >= 0 AND empty_slots >= 0
)
WHERE ts BETWEEN tick - INTERVAL 30 MINUTE AND tick
QUALIFY row_number() OVER (PARTITION BY id, tick ORDER BY ts DESC, seq DESC) = 1

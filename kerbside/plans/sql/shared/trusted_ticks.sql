trusted_ticks AS (
    SELECT id, tick, free_bikes, empty_slots
    FROM (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(5 * ahead) AS tick
        FROM trusted_rows, range(0, 4) steps(ahead)
    )
    WHERE ts BETWEEN tick - INTERVAL 15 MINUTE AND tick
    QUALIFY row_number() OVER (PARTITION BY id, tick ORDER BY ts DESC, seq DESC) = 1
)

WITH signs AS (
    SELECT id, ts AS last_seen, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS back_at
    FROM (SELECT DISTINCT id, ts FROM station_status WHERE id IS NOT NULL)
)
SELECT *,
       epoch(coalesce(back_at, (SELECT max(ts) FROM station_status)) - last_seen) AS silent_seconds
FROM signs
WHERE coalesce(back_at, (SELECT max(ts) FROM station_status)) > last_seen + INTERVAL 15 MINUTE

WITH
-- include snapshot_outcomes
SELECT snapshot_id, feed_url, fetched_at, coalesce(strlen(body), 0) AS body_bytes, outcome,
       len(stations)::INT AS elements,
       len([s FOR s IN stations IF json_type(s) = 'NULL'])::INT AS null_elements,
       epoch(fetched_at - lag(fetched_at) OVER polls) AS gap_seconds
FROM snapshot_outcomes
WINDOW polls AS (PARTITION BY feed_url ORDER BY fetched_at, snapshot_id)

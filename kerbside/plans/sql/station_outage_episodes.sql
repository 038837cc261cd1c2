WITH states AS (
    SELECT id, ts, seq,
           CASE WHEN free_bikes = 0 AND empty_slots = 0 THEN 'out_of_service'
                WHEN free_bikes = 0 THEN 'empty' WHEN empty_slots = 0 THEN 'full'
                ELSE 'normal' END AS state
    FROM station_status
    WHERE id IS NOT NULL AND free_bikes >= 0 AND empty_slots >= 0
), marked AS (
    SELECT *, state <> lag(state) OVER history OR epoch(ts - lag(ts) OVER history) > 900 AS opens
    FROM states
    WINDOW history AS (PARTITION BY id ORDER BY ts, seq)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY ts, seq) AS episode FROM marked
)
SELECT first(seq ORDER BY ts, seq) AS first_seq, id, state, min(ts) AS started_at,
       max(ts) AS ended_at, count(*) AS observations
FROM numbered
WHERE state <> 'normal'
GROUP BY id, state, episode

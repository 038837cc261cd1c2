WITH marked AS (
    SELECT punto_medida, ts, seq, intensidad,
           intensidad <> lag(intensidad) OVER history
               OR epoch(ts - lag(ts) OVER history) > 3600 AS opens
    FROM counter_readings
    WHERE punto_medida IS NOT NULL AND intensidad >= 0
    WINDOW history AS (PARTITION BY punto_medida ORDER BY ts, seq)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY punto_medida ORDER BY ts, seq) AS episode
    FROM marked
)
SELECT punto_medida, min(ts) AS started_at, max(ts) AS ended_at, intensidad,
       count(*) AS observations
FROM numbered
WHERE intensidad > 0
GROUP BY punto_medida, intensidad, episode
HAVING epoch(max(ts) - min(ts)) >= 3600

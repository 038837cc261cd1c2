WITH hindered AS (
    SELECT *, epoch(ts - lag(ts) OVER (PARTITION BY idtramo ORDER BY ts)) > 1200 AS opens
    FROM traffic_status
    WHERE estado >= 1 AND idtramo <> 0
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY idtramo ORDER BY ts) AS session_no
    FROM hindered
)
SELECT idtramo, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS observations,
       max(estado) AS max_estado
FROM numbered
GROUP BY idtramo, session_no

WITH places AS (
    SELECT punto_medida, location[1] AS lon, location[2] AS lat
    FROM counter_readings
    WHERE punto_medida IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY punto_medida ORDER BY ts DESC, seq DESC) = 1
), states AS (
    FROM traffic_status
    WHERE idtramo <> 0
    QUALIFY row_number() OVER (PARTITION BY idtramo, ts ORDER BY seq DESC) = 1
), vertices AS (
    SELECT idtramo, unnest(arg_max(location.coordinates, ts)) AS vertex FROM states GROUP BY idtramo
), pairs AS (
    SELECT *, vertex[1] AS other_lon, vertex[2] AS other_lat
    FROM places
    JOIN vertices ON vertex[2] BETWEEN lat - 0.01 AND lat + 0.01
),
-- include measured_pairs
, probes AS (
    SELECT punto_medida, idtramo, ts, intensidad
    FROM (SELECT DISTINCT punto_medida, idtramo FROM measured_pairs WHERE distance_m <= 250)
    JOIN counter_readings USING (punto_medida)
    WHERE intensidad >= 0
)
SELECT punto_medida, p.idtramo,
       CASE WHEN s.ts < p.ts - INTERVAL 30 MINUTE THEN 'unknown' WHEN estado = 0 THEN 'free'
            WHEN estado >= 1 THEN 'hindered' ELSE 'unknown' END AS state,
       count(*) AS readings, avg(intensidad) AS mean_flow
FROM probes p
ASOF LEFT JOIN states s ON s.idtramo = p.idtramo AND p.ts >= s.ts
GROUP BY ALL

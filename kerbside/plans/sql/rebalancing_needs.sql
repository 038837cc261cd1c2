WITH
-- include reporting_stations
SELECT id, name, free_bikes, free_bikes + empty_slots AS docks, docks // 2 AS target_bikes,
       free_bikes - target_bikes AS surplus,
       CASE WHEN free_bikes > 0.8 * docks THEN 'collect' WHEN free_bikes < 0.2 * docks THEN 'deliver'
            ELSE 'none' END AS need
FROM reporting_stations
WHERE status = 'OPEN' AND free_bikes >= 0 AND empty_slots >= 0 AND docks > 0

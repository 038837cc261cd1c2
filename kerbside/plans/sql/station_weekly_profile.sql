WITH kept AS (
    SELECT id, ts AT TIME ZONE 'UTC' AS utc, free_bikes
    FROM station_status
    WHERE id IS NOT NULL AND free_bikes >= 0
    QUALIFY row_number() OVER (
        PARTITION BY id, time_bucket(INTERVAL 5 MINUTE, ts) ORDER BY ts DESC, seq DESC
    ) = 1
), slots AS (
    SELECT id, isodow(utc)::INT AS weekday, hour(utc)::INT AS hour_of_day, count(*) AS samples,
           avg(free_bikes) AS mean_bikes, list(free_bikes ORDER BY free_bikes) AS sorted
    FROM kept
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted), sorted[(samples + 9) // 10] AS p10_bikes,
       sorted[(samples + 1) // 2] AS median_bikes, sorted[(9 * samples + 9) // 10] AS p90_bikes
FROM slots

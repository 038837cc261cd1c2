SELECT *,
       CASE WHEN empty_slots_total >= 2000 THEN 'green' WHEN empty_slots_total >= 1000 THEN 'yellow'
            WHEN empty_slots_total >= 0 THEN 'red' END AS empty_slots_band,
       CASE WHEN free_bikes_total >= 6000 THEN 'red' WHEN free_bikes_total >= 2000 THEN 'yellow'
            WHEN free_bikes_total >= 0 THEN 'green' END AS free_bikes_band
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end,
           count(*) AS observations,
           coalesce(sum(empty_slots), 0)::BIGINT AS empty_slots_total,
           coalesce(sum(free_bikes), 0)::BIGINT AS free_bikes_total
    FROM station_status
    GROUP BY ALL
)

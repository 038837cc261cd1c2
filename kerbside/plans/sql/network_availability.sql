WITH
-- include trusted_rows, trusted_ticks
SELECT tick, count(*) AS stations,
       sum(free_bikes)::BIGINT AS free_bikes, sum(empty_slots)::BIGINT AS empty_slots,
       count(*) FILTER (trusted_ticks.free_bikes = 0) AS empty_stations,
       count(*) FILTER (trusted_ticks.empty_slots = 0) AS full_stations
FROM trusted_ticks
GROUP BY tick

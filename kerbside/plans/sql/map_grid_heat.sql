WITH
-- include map_stations
SELECT zoom::INT AS zoom,
       least(floor((lon + 180) / 360 * 2 ** zoom), 2 ** zoom - 1)::BIGINT AS tile_x,
       floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ** zoom)::BIGINT AS tile_y,
       count(*) AS stations,
       coalesce(sum(free_bikes), 0)::BIGINT AS free_bikes,
       coalesce(sum(empty_slots), 0)::BIGINT AS empty_slots,
       count(*) FILTER (free_bikes = 0) AS empty_stations
FROM map_stations, range(10, 17) zooms(zoom)
WHERE abs(lat) <= 85
GROUP BY ALL

WITH
-- include map_stations
SELECT id, seq, ts, name, empty_slots, free_bikes, lon, lat FROM map_stations

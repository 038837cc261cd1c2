WITH
-- include map_counters
SELECT punto_medida, seq, ts, modified, intensidad, lon, lat FROM map_counters

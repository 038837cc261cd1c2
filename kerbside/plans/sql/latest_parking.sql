WITH
-- include map_parking
SELECT id, seq, ts, plazas, lon, lat FROM map_parking

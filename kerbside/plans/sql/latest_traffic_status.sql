WITH
-- include map_traffic
SELECT idtramo, seq, ts, modified, denominacion, estado,
       CASE WHEN estado = 0 THEN '#40d01f' WHEN estado >= 1 THEN '#FF0000' END AS colour,
       line AS coordinates
FROM map_traffic

WITH RECURSIVE
-- include map_traffic
, hindered AS (
    FROM map_traffic WHERE idtramo <> 0 AND estado >= 1
), pairs AS (
    SELECT idtramo, a[1] AS lon, a[2] AS lat, b[1] AS other_lon, b[2] AS other_lat
    FROM (SELECT idtramo, unnest(line[:-2]) AS a, unnest(line[2:]) AS b FROM hindered)
),
-- include measured_pairs
, ends AS (
    SELECT idtramo, unnest([line[1], line[-1]]) AS junction FROM hindered
), reached(idtramo, origin) AS (
    SELECT idtramo, idtramo FROM hindered
    UNION
    SELECT onward.idtramo, origin
    FROM reached JOIN ends USING (idtramo) JOIN ends onward USING (junction)
    WHERE origin < onward.idtramo
)
SELECT idtramo, corridor_id, count(*) OVER members AS corridor_segments, length_m,
       sum(length_m) OVER members AS corridor_m
FROM (SELECT idtramo, min(origin) AS corridor_id FROM reached GROUP BY idtramo)
JOIN (SELECT idtramo, sum(distance_m) AS length_m FROM measured_pairs GROUP BY idtramo)
  USING (idtramo)
WINDOW members AS (PARTITION BY corridor_id)

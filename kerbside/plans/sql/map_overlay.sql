WITH
-- include readings
SELECT layer, entity, list_position(['stations', 'traffic', 'counters'], layer) AS layer_order, ts,
       metric, CASE layer WHEN 'traffic' THEN 'LineString' ELSE 'Point' END AS geometry_type,
       len(line)::INT AS vertices, line[1][1] AS lon, line[1][2] AS lat
FROM readings
WHERE layer <> 'parking' AND entity IS NOT NULL
  AND ts BETWEEN '2020-02-29 12:00:00+00' AND '2020-09-30 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY layer, entity ORDER BY ts DESC, seq DESC) = 1

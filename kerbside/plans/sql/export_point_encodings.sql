WITH
-- include readings
SELECT layer, seq, entity,
       strftime((ts AT TIME ZONE 'UTC') + INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%S.000+01:00') AS ts_text,
       line[1] AS point_array
FROM readings
WHERE layer IN ('counters', 'parking')

WITH
-- include readings
, stored AS (
    SELECT table_name, entity, ts FROM readings
    UNION ALL
    SELECT 'station_status_v1', id, ts FROM station_status_v1
), ranges AS (
    SELECT span, range_start::TIMESTAMPTZ AS range_start,
           unnest(['station_status', 'station_status_v1', 'traffic_status', 'counter_readings',
                   'parking_status']) AS table_name
    FROM (VALUES ('5 minutes', '2020-09-30 11:55:00+00'),
                 ('7 minutes', '2020-09-30 11:53:00+00'),
                 ('9 minutes', '2020-09-30 11:51:00+00'),
                 ('7 months', '2020-02-29 12:00:00+00')) spans(span, range_start)
)
SELECT r.table_name, span, range_start, count(ts) AS row_count, count(DISTINCT entity) AS entities,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ranges r
LEFT JOIN stored s
  ON s.table_name = r.table_name AND ts BETWEEN range_start AND '2020-09-30 12:00:00+00'
GROUP BY ALL

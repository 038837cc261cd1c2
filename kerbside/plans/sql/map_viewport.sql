WITH
-- include readings
SELECT layer, entity, seq, ts, metric
FROM readings
WHERE entity IS NOT NULL AND ts BETWEEN '2020-02-29 12:00:00+00' AND '2020-09-30 12:00:00+00'
  AND list_max([v[1] FOR v IN line]) >= -0.44458 AND list_min([v[1] FOR v IN line]) <= -0.20258
  AND list_max([v[2] FOR v IN line]) >= 39.42956 AND list_min([v[2] FOR v IN line]) <= 39.51945
QUALIFY row_number() OVER (PARTITION BY layer, entity ORDER BY ts DESC, seq DESC) = 1

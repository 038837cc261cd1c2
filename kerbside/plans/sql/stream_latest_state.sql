WITH
-- include readings
SELECT layer, entity, seq, ts, metric, count(*) OVER (PARTITION BY layer, entity) AS observations
FROM readings
WHERE entity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY layer, entity ORDER BY ts DESC, seq DESC) = 1

WITH
-- include readings
SELECT table_name, (ts AT TIME ZONE 'UTC')::DATE AS obs_date, count(*) AS rows_written,
       count(*) AS rows_found, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings
GROUP BY ALL

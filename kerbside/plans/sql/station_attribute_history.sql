WITH filled AS (
    SELECT id, ts, seq,
           {'name': last_value(name IGNORE NULLS) OVER history,
            'address': last_value(address IGNORE NULLS) OVER history,
            'banking': last_value(banking IGNORE NULLS) OVER history,
            'latitude': latitude, 'longitude': longitude} AS tracked
    FROM station_status
    WHERE id IS NOT NULL
    WINDOW history AS (PARTITION BY id ORDER BY ts, seq)
), marked AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY ts, seq) AS opens
    FROM filled
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY ts, seq))::INT AS version_no
    FROM marked
), versions AS (
    SELECT id, version_no, tracked, min(ts) AS valid_from, count(*) AS observations
    FROM numbered
    GROUP BY ALL
)
SELECT id, version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, tracked.*,
       observations
FROM versions

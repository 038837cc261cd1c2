snapshot_outcomes AS (
    SELECT *,
           CASE WHEN coalesce(body, '') = '' THEN 'empty'
                WHEN NOT json_valid(body) THEN 'malformed'
                -- DuckDB also accepts NaN, Infinity and trailing commas outside strings.
                WHEN regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g'),
                                    '(?i)nan|inf|,\s*[\]}]') THEN 'malformed'
                WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
                WHEN json_type(body, '$.network.stations') = 'ARRAY' THEN 'ok'
                ELSE 'no_stations' END AS outcome,
           CASE WHEN outcome = 'ok' THEN json_extract(body, '$.network.stations[*]') END AS stations
    FROM (SELECT DISTINCT * FROM station_snapshots)
)

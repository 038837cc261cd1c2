WITH
-- include snapshot_outcomes
SELECT snapshot_id, (number - 1)::INT AS pos, fetched_at, json_type(element) = 'NULL' AS is_blank,
       CASE WHEN json_type(element, '$.id') = 'VARCHAR' THEN element ->> '$.id' END AS station_id
FROM (
    SELECT snapshot_id, fetched_at, unnest(stations) AS element,
           generate_subscripts(stations, 1) AS number
    FROM snapshot_outcomes
)

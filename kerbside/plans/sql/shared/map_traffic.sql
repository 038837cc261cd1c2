map_traffic AS (
    SELECT *, location.coordinates AS line
    FROM traffic_status
    WHERE ts BETWEEN '2020-02-29 12:00:00+00' AND '2020-09-30 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY idtramo ORDER BY ts DESC, seq DESC) = 1
)

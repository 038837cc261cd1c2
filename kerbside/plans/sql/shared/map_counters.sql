map_counters AS (
    SELECT *, location[1] AS lon, location[2] AS lat
    FROM counter_readings
    WHERE punto_medida IS NOT NULL
      AND ts BETWEEN '2020-02-29 12:00:00+00' AND '2020-09-30 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY punto_medida ORDER BY ts DESC, seq DESC) = 1
)

WITH centred AS (
    SELECT *, median(intensidad::DOUBLE) OVER slot AS median_flow
    FROM counter_readings
    WHERE punto_medida IS NOT NULL
    WINDOW slot AS (PARTITION BY punto_medida, hour(ts AT TIME ZONE 'UTC'))
    QUALIFY count(*) OVER slot >= 10
)
SELECT seq, punto_medida, ts, intensidad, median_flow,
       median(abs(intensidad - median_flow)) OVER slot AS spread,
       (intensidad - median_flow) / greatest(spread, 1) AS score
FROM centred
WINDOW slot AS (PARTITION BY punto_medida, hour(ts AT TIME ZONE 'UTC'))
QUALIFY abs(score) > 6

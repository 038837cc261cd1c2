WITH kept AS (
    SELECT punto_medida, ts AT TIME ZONE 'UTC' AS utc, arg_max(intensidad, seq) AS intensidad
    FROM counter_readings
    WHERE punto_medida IS NOT NULL AND counter_readings.intensidad >= 0
    GROUP BY ALL
), hourly AS (
    SELECT punto_medida, utc::DATE AS obs_date, hour(utc)::INT AS hour_of_day,
           avg(intensidad) AS flow
    FROM kept
    GROUP BY ALL
), daily AS (
    SELECT punto_medida, obs_date, count(*)::INT AS hours_seen, avg(flow) AS mean_flow,
           first(hour_of_day ORDER BY flow DESC, hour_of_day) AS peak_hour, max(flow) AS peak_flow
    FROM hourly
    GROUP BY ALL
)
SELECT today.*, earlier.mean_flow AS previous_mean_flow
FROM daily today
LEFT JOIN daily earlier
  ON earlier.punto_medida = today.punto_medida AND earlier.obs_date = today.obs_date - 1

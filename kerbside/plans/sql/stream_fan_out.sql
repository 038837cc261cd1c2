SELECT unnest(['table', 'log']) AS sink, seq, modified, punto_medida, intensidad, angulo,
       location[1] AS lon, location[2] AS lat
FROM counter_readings

measured_pairs AS (
    SELECT *,
           2 * 6371008.8 * asin(least(1, sqrt(
               sin(radians(other_lat - lat) / 2) ** 2
               + cos(radians(lat)) * cos(radians(other_lat)) * sin(radians(other_lon - lon) / 2) ** 2
           ))) AS distance_m
    FROM pairs
)

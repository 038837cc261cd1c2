WITH
-- include map_counters, map_traffic
, pieces AS (
    SELECT idtramo, estado, unnest(line[:-2]) AS a, unnest(line[2:]) AS b
    FROM map_traffic
    WHERE idtramo <> 0
), planar AS (
    SELECT punto_medida, idtramo, estado,
           (a[1] - lon) * 111195 * cos(radians(lat)) AS x, (a[2] - lat) * 111195 AS y,
           (b[1] - a[1]) * 111195 * cos(radians(lat)) AS dx, (b[2] - a[2]) * 111195 AS dy
    FROM map_counters
    JOIN pieces ON lat BETWEEN least(a[2], b[2]) - 0.001 AND greatest(a[2], b[2]) + 0.001
), measured AS (
    SELECT *,
           CASE WHEN x * dx + y * dy >= 0 THEN sqrt(x ** 2 + y ** 2)
                WHEN (x + dx) * dx + (y + dy) * dy <= 0 THEN sqrt((x + dx) ** 2 + (y + dy) ** 2)
                ELSE abs(x * dy - y * dx) / sqrt(dx ** 2 + dy ** 2) END AS distance_m
    FROM planar
)
SELECT c.punto_medida, intensidad, idtramo, estado, distance_m
FROM map_counters c
LEFT JOIN measured m ON m.punto_medida = c.punto_medida AND distance_m <= 100
QUALIFY row_number() OVER (
    PARTITION BY c.punto_medida ORDER BY round(distance_m, 3), idtramo, distance_m
) = 1

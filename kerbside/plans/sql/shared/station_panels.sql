station_panels AS (
    SELECT 'empty_slots_total' AS panel, 'all' AS item,
           coalesce(sum(empty_slots), 0)::DOUBLE AS amount
    FROM gauge_rows
    UNION ALL
    SELECT 'free_bikes_total', 'all', coalesce(sum(free_bikes), 0) FROM gauge_rows
    UNION ALL
    SELECT 'empty_slots_avg', 'all', avg(empty_slots) FROM panel_rows
    UNION ALL
    SELECT 'free_bikes_avg', 'all', avg(free_bikes) FROM panel_rows
    UNION ALL
    (SELECT 'top_empty_slots', name, coalesce(sum(empty_slots), 0) AS total
     FROM panel_rows WHERE name IS NOT NULL GROUP BY name ORDER BY total DESC, name LIMIT 5)
    UNION ALL
    (SELECT 'top_free_bikes', name, coalesce(sum(free_bikes), 0) AS total
     FROM panel_rows WHERE name IS NOT NULL GROUP BY name ORDER BY total DESC, name LIMIT 5)
)

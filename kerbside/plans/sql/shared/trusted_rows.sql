trusted_rows AS (
    SELECT *
    FROM station_status
    WHERE id IS NOT NULL AND status = 'OPEN' AND free_bikes >= 0 AND empty_slots >= 0
      AND greatest(free_bikes, empty_slots) NOT IN (0, 255)
)

SELECT DISTINCT payload, strlen(payload) AS payload_bytes
FROM station_messages
WHERE payload IS NOT NULL

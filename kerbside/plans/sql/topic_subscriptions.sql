WITH published AS (
    SELECT 'stations' AS topic, * FROM station_messages
    UNION ALL SELECT 'counters', * FROM counter_messages
    UNION ALL SELECT 'parking', * FROM parking_messages
    UNION ALL SELECT 'traffic', * FROM traffic_messages
), subscriptions AS (
    SELECT topic, unnest(['live', 'replay']) AS subscription
    FROM (VALUES ('stations'), ('counters'), ('parking'), ('traffic')) topics(topic)
)
SELECT s.topic, subscription, count(seq) AS messages,
       count(seq) FILTER (payload IS NULL) AS null_payloads,
       count(seq) FILTER (payload = '') AS empty_payloads,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM subscriptions s
LEFT JOIN published p
  ON p.topic = s.topic AND (subscription = 'live' OR received_at >= '2020-10-01 00:00:00+00')
GROUP BY ALL

-- Messages ignored as late (window end + 60 s slack <= first arrival), per
-- table and 60-second window, with the largest delay in whole seconds.
WITH deliveries AS (
    SELECT 'posts' AS topic, message_id, publish_time, received_at FROM post_messages
    UNION ALL
    SELECT 'profiles' AS topic, message_id, publish_time, received_at FROM profile_messages
), arrivals AS (
    SELECT topic, message_id, publish_time AS ts, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY topic, message_id ORDER BY received_at, publish_time) AS copy
          FROM deliveries)
    WHERE copy = 1
), windowed AS (
    SELECT topic, ts, received_at,
           time_bucket(INTERVAL 60 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start
    FROM arrivals
)
SELECT topic, timezone('UTC', window_start) AS window_start, count(*) AS late,
       max(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000))::BIGINT AS max_delay_s
FROM windowed
WHERE window_start + INTERVAL 120 SECOND <= received_at
GROUP BY topic, window_start

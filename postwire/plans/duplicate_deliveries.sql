-- Message ids landed more than once on either subscription, with copy counts
-- and first/last landing times.
SELECT 'posts' AS topic, message_id, count(*) AS copies,
       timezone('UTC', min(received_at)) AS first_received_at,
       timezone('UTC', max(received_at)) AS last_received_at
FROM post_messages
GROUP BY message_id
HAVING count(*) > 1
UNION ALL
SELECT 'profiles' AS topic, message_id, count(*) AS copies,
       timezone('UTC', min(received_at)) AS first_received_at,
       timezone('UTC', max(received_at)) AS last_received_at
FROM profile_messages
GROUP BY message_id
HAVING count(*) > 1

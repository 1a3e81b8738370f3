SELECT msg_id, count(*) AS deliveries, min(received_ts) AS first_received_ts, max(received_ts) AS last_received_ts
FROM messages
GROUP BY msg_id

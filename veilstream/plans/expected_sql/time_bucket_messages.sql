WITH firsts AS (SELECT msg_id, min(epoch_us(received_ts)) AS r FROM messages GROUP BY msg_id)
SELECT make_timestamp(CAST(r - (r % 60000000) AS BIGINT)) AS bucket_ts, count(*) AS messages
FROM firsts
GROUP BY 1

SELECT msg_id, arg_min_null(publish_ts, received_ts) AS publish_ts, min(received_ts) AS received_ts,
       arg_min_null(subscription, received_ts) AS subscription, arg_min_null(payload, received_ts) AS payload,
       CAST(make_timestamp(CAST(epoch_us(arg_min_null(publish_ts, received_ts)) - (epoch_us(arg_min_null(publish_ts, received_ts)) % 86400000000) AS BIGINT)) AS DATE) AS publish_date
FROM messages GROUP BY msg_id

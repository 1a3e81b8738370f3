WITH firsts AS (
  SELECT msg_id, arg_min_null(subscription, received_ts) AS subscription, arg_min_null(payload, received_ts) AS payload,
         arg_min_null(publish_ts, received_ts) AS publish_ts
  FROM messages GROUP BY msg_id
), parsed AS (
  SELECT f.*,
         coalesce(json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS is_obj,
         CASE subscription WHEN 'sub-user-events' THEN 'user_id' WHEN 'sub-name-events' THEN 'first_name' END AS k
  FROM firsts f
), kv AS (
  SELECT p.msg_id, arg_max_null(e.value, e.id) AS v, arg_max_null(e.type, e.id) AS t
  FROM parsed p, json_each(CASE WHEN p.is_obj THEN p.payload ELSE '{}' END) e
  WHERE e.key = p.k
  GROUP BY p.msg_id
), tagged AS (
  SELECT p.msg_id, p.subscription, p.payload, p.publish_ts,
         CASE WHEN p.is_obj AND coalesce(kv.t, 'NULL') <> 'NULL' THEN 'ok' ELSE 'err' END AS status,
         CASE WHEN NOT p.is_obj THEN 'malformed json'
              WHEN coalesce(kv.t, 'NULL') = 'NULL' THEN 'missing key' END AS reason,
         CASE WHEN p.is_obj AND coalesce(kv.t, 'NULL') <> 'NULL'
              THEN CASE WHEN kv.t = 'VARCHAR' THEN kv.v ->> '$' ELSE CAST(kv.v AS VARCHAR) END END AS key_value
  FROM parsed p LEFT JOIN kv USING (msg_id)
)
SELECT make_timestamp(CAST(epoch_us(publish_ts) - (epoch_us(publish_ts) % 3600000000) AS BIGINT)) AS hour_ts, subscription,
       count(*) AS messages, count(*) FILTER (WHERE reason = 'malformed json') AS malformed,
       count(*) FILTER (WHERE reason = 'missing key') AS missing_key
FROM tagged GROUP BY 1, 2

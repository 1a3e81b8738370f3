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
), objs AS (
  SELECT * FROM tagged WHERE subscription = 'sub-user-events' AND reason IS DISTINCT FROM 'malformed json'
), fields AS (
  SELECT o.msg_id, e.key, arg_max_null(e.value, e.id) AS v, arg_max_null(e.type, e.id) AS t
  FROM objs o, json_each(o.payload) e GROUP BY o.msg_id, e.key
), props AS (
  SELECT f.msg_id, p.key, arg_max_null(p.value, p.id) AS v, arg_max_null(p.type, p.id) AS t
  FROM fields f, json_each(CASE WHEN f.t = 'OBJECT' THEN f.v ELSE '{}' END) p
  WHERE f.key = 'props' GROUP BY f.msg_id, p.key
)
SELECT o.msg_id,
       (SELECT CASE WHEN t = 'NULL' THEN NULL WHEN t = 'VARCHAR' THEN v ->> '$' ELSE CAST(v AS VARCHAR) END
        FROM fields f WHERE f.msg_id = o.msg_id AND f.key = 'user_id') AS user_id,
       (SELECT CASE WHEN t = 'VARCHAR' THEN v ->> '$' END FROM fields f WHERE f.msg_id = o.msg_id AND f.key = 'event') AS event,
       (SELECT CASE WHEN t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(CAST(v AS VARCHAR) AS DOUBLE) END
        FROM fields f WHERE f.msg_id = o.msg_id AND f.key = 'amount') AS amount,
       (SELECT CASE WHEN t = 'VARCHAR' THEN v ->> '$' END FROM props p WHERE p.msg_id = o.msg_id AND p.key = 'campaign') AS campaign,
       (SELECT CASE WHEN t = 'VARCHAR' THEN v ->> '$' END FROM props p WHERE p.msg_id = o.msg_id AND p.key = 'device') AS device,
       EXISTS (SELECT 1 FROM fields f WHERE f.msg_id = o.msg_id AND f.key = 'user_name') AS has_user_name,
       o.payload
FROM objs o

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
), name_msgs AS (
  SELECT t.msg_id, t.publish_ts, t.key_value AS first_name,
         (SELECT arg_max_null(CASE WHEN e.type = 'NULL' THEN NULL WHEN e.type = 'VARCHAR' THEN e.value ->> '$' ELSE CAST(e.value AS VARCHAR) END, e.id)
          FROM json_each(t.payload) e WHERE e.key = 'last_name') AS last_name,
         t.payload
  FROM tagged t WHERE t.status = 'ok' AND t.subscription = 'sub-name-events'
), served AS (
  SELECT m.*, s.status,
         CASE WHEN s.status = 200 THEN s.gender ELSE 'unknown' END AS gender,
         CASE WHEN s.status = 200 THEN s.probability END AS probability
  FROM name_msgs m LEFT JOIN name_service s ON s.name = m.first_name
), cache_live AS (
  SELECT cache_key, arg_max_null(reply, stored_ts) AS reply, max(stored_ts) AS stored_ts FROM reply_cache
  WHERE stored_ts > TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 1 DAY GROUP BY cache_key
), cache_any AS (
  SELECT DISTINCT cache_key FROM reply_cache
), per_name AS (
  SELECT first_name, count(*) AS n,
         CASE WHEN 'entity_id: ' || first_name IN (SELECT cache_key FROM cache_live) THEN 'hit'
              WHEN 'entity_id: ' || first_name IN (SELECT cache_key FROM cache_any) THEN 'expired'
              ELSE 'absent' END AS outcome
  FROM name_msgs GROUP BY first_name
)
SELECT outcome, count(*) AS names, sum(n) AS messages FROM per_name GROUP BY outcome

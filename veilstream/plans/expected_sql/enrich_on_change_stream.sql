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
), lines_parsed AS (
  SELECT snapshot_id, written_ts, line_no, line,
         regexp_full_match(coalesce(line, ''), '[ \t\n\x0B\f\r]*') AS blank,
         coalesce(json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS is_obj
  FROM user_snapshots
), line_fields AS (
  SELECT l.snapshot_id, l.line_no, e.key,
         arg_max_null(CASE WHEN e.type = 'NULL' THEN NULL WHEN e.type = 'VARCHAR' THEN e.value ->> '$' ELSE CAST(e.value AS VARCHAR) END, e.id) AS val
  FROM lines_parsed l, json_each(CASE WHEN l.is_obj AND NOT l.blank THEN l.line ELSE '{}' END) e
  WHERE e.key IN ('user_id', 'first_name', 'last_name')
  GROUP BY l.snapshot_id, l.line_no, e.key
), classified AS (
  SELECT l.snapshot_id, l.written_ts, l.line_no, l.blank,
         NOT l.blank AND NOT l.is_obj AS bad_json,
         NOT l.blank AND l.is_obj AND u.val IS NULL AS missing_key,
         CASE WHEN NOT l.blank AND l.is_obj THEN u.val END AS user_id,
         f.val AS first_name, n.val AS last_name
  FROM lines_parsed l
  LEFT JOIN line_fields u ON u.snapshot_id = l.snapshot_id AND u.line_no = l.line_no AND u.key = 'user_id'
  LEFT JOIN line_fields f ON f.snapshot_id = l.snapshot_id AND f.line_no = l.line_no AND f.key = 'first_name'
  LEFT JOIN line_fields n ON n.snapshot_id = l.snapshot_id AND n.line_no = l.line_no AND n.key = 'last_name'
), per_user AS (
  SELECT snapshot_id, user_id, count(*) AS n_lines,
         arg_max_null(first_name, line_no) AS first_name, arg_max_null(last_name, line_no) AS last_name
  FROM classified WHERE user_id IS NOT NULL GROUP BY snapshot_id, user_id
), report AS (
  SELECT c.snapshot_id, min(c.written_ts) AS written_ts, count(*) AS lines,
         count(*) FILTER (WHERE c.blank) AS blank, count(*) FILTER (WHERE c.bad_json) AS bad_json,
         count(*) FILTER (WHERE c.missing_key) AS missing_key
  FROM classified c GROUP BY c.snapshot_id
), versions AS (
  SELECT r.*, coalesce(u.users, 0) AS users, coalesce(u.repeated, 0) AS repeated,
         r.bad_json = 0 AND r.missing_key = 0 AS valid
  FROM report r LEFT JOIN (SELECT snapshot_id, count(*) AS users, count(*) FILTER (WHERE n_lines > 1) AS repeated
                           FROM per_user GROUP BY snapshot_id) u USING (snapshot_id)
), records AS (
  SELECT p.snapshot_id, p.user_id, p.first_name, p.last_name, v.written_ts
  FROM per_user p JOIN versions v USING (snapshot_id) WHERE v.valid
), user_msgs AS (
  SELECT t.msg_id, t.publish_ts, t.key_value AS user_id,
         (SELECT arg_max_null(CASE WHEN e.type = 'NULL' THEN NULL WHEN e.type = 'VARCHAR' THEN e.value ->> '$' ELSE CAST(e.value AS VARCHAR) END, e.id)
          FROM json_each(t.payload) e WHERE e.key = 'event') AS event,
         t.payload
  FROM tagged t WHERE t.status = 'ok' AND t.subscription = 'sub-user-events'
), enriched AS (
  SELECT m.msg_id, m.publish_ts, m.user_id, m.event, m.payload, r.user_id IS NOT NULL AS matched,
         r.first_name, r.last_name,
         CASE WHEN r.user_id IS NULL THEN 'unknown' ELSE coalesce(r.first_name, '') || ' ' || coalesce(r.last_name, '') END AS user_name
  FROM user_msgs m LEFT JOIN (SELECT * FROM records WHERE snapshot_id = 6) r ON r.user_id = m.user_id
), valid_versions AS (
  SELECT snapshot_id, written_ts FROM versions WHERE valid
), notices AS (
  SELECT notice_id, min(received_ts) AS received_ts FROM file_notices GROUP BY notice_id
), loads AS (
  SELECT n.notice_id, n.received_ts, v.snapshot_id
  FROM notices n ASOF LEFT JOIN valid_versions v ON n.received_ts >= v.written_ts
), real_loads AS (
  SELECT received_ts, snapshot_id FROM loads WHERE snapshot_id IS NOT NULL
), first_load AS (
  SELECT arg_min_null(snapshot_id, received_ts) AS snapshot_id, min(received_ts) AS received_ts FROM real_loads
), on_change AS (
  SELECT m.*, coalesce(l.snapshot_id, (SELECT snapshot_id FROM first_load)) AS snapshot_id
  FROM user_msgs m ASOF LEFT JOIN real_loads l ON m.publish_ts >= l.received_ts
), on_change_enriched AS (
  SELECT c.msg_id, c.publish_ts, c.user_id, c.event, c.payload, r.user_id IS NOT NULL AS matched, r.first_name, r.last_name,
         CASE WHEN r.user_id IS NULL THEN 'unknown' ELSE coalesce(r.first_name, '') || ' ' || coalesce(r.last_name, '') END AS user_name,
         c.snapshot_id
  FROM on_change c LEFT JOIN records r ON r.snapshot_id = c.snapshot_id AND r.user_id = c.user_id
)
SELECT * FROM on_change_enriched

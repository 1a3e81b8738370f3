WITH lines_parsed AS (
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
)
SELECT user_id, first_name, last_name FROM records WHERE snapshot_id = 6

WITH calls AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY call_id) AS k FROM model_calls) WHERE k = 1
), latest AS (
  SELECT question_id, status AS last_status,
         row_number() OVER (PARTITION BY question_id ORDER BY started_at DESC, call_id DESC) AS r
  FROM calls
)
SELECT c.question_id, count(*) AS attempts, count(*) FILTER (WHERE c.status = 'ok') AS ok_attempts,
       any_value(l.last_status) AS last_status, CAST(coalesce(sum(c.out_tokens), 0) AS BIGINT) AS out_tokens
FROM calls c JOIN latest l ON l.question_id = c.question_id AND l.r = 1
GROUP BY c.question_id

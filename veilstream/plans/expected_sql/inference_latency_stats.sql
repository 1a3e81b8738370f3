WITH calls AS (
  SELECT *, status = 'ok' AND started_at IS NOT NULL AND ended_at IS NOT NULL AS counted
  FROM (SELECT *, row_number() OVER (PARTITION BY call_id) AS k FROM model_calls) WHERE k = 1
)
SELECT run_id,
       count(*) FILTER (WHERE counted) AS calls,
       min(ended_at - started_at) FILTER (WHERE counted) AS min_s,
       max(ended_at - started_at) FILTER (WHERE counted) AS max_s,
       avg(ended_at - started_at) FILTER (WHERE counted) AS mean_s,
       max(ended_at) FILTER (WHERE counted) - min(started_at) FILTER (WHERE counted) AS elapsed_s
FROM calls
GROUP BY run_id

WITH calls AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY call_id) AS k FROM model_calls) WHERE k = 1
  AND status = 'ok' AND started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at >= started_at
), events AS (
  SELECT run_id, started_at AS t, 1 AS d FROM calls
  UNION ALL SELECT run_id, ended_at AS t, -1 AS d FROM calls
), running AS (
  SELECT run_id, sum(d) OVER (PARTITION BY run_id ORDER BY t, d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM events
), peaks AS (
  SELECT run_id, CAST(max(n) AS BIGINT) AS peak_in_flight FROM running GROUP BY run_id
), per_worker AS (
  SELECT run_id, worker, count(*) AS n,
         row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, worker) AS r
  FROM calls GROUP BY run_id, worker
)
SELECT p.run_id, p.peak_in_flight, w.worker AS busiest_worker, w.n AS worker_calls
FROM peaks p JOIN per_worker w ON w.run_id = p.run_id AND w.r = 1

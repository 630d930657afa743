WITH s AS (
  SELECT decision AS "group", count(*) AS results, count(*) FILTER (WHERE decision = 'approved') / count(*) AS approval_rate,
    avg(processing_time_ms) AS avg_latency_ms, quantile_cont(processing_time_ms, 0.5) AS p50_ms,
    quantile_cont(processing_time_ms, 0.95) AS p95_ms, quantile_cont(processing_time_ms, 0.99) AS p99_ms
  FROM mod_results GROUP BY decision
), t AS (
  SELECT "group", list(v ORDER BY n DESC, v) AS top_violations
  FROM (SELECT decision AS "group", v, count(*) AS n FROM (SELECT decision, unnest(violations) AS v FROM mod_results) GROUP BY 1, 2)
  GROUP BY 1
)
SELECT s.*, coalesce(t.top_violations, []) AS top_violations FROM s LEFT JOIN t USING ("group")

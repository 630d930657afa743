-- Evaluated at 2026-03-02 00:00 UTC.
WITH h AS (SELECT * FROM {{hourly}}), s AS (SELECT * FROM {{sla}}),
v AS (
  SELECT (SELECT avg(avg_processing_time_ms) FROM h WHERE metric_hour >= TIMESTAMP '2026-03-01 23:55:00' AND metric_hour <= TIMESTAMP '2026-03-02 00:00:00') AS high_latency,
    (SELECT avg(compliance_pct) FROM s WHERE metric_hour >= TIMESTAMP '2026-03-01 23:00:00' AND metric_hour <= TIMESTAMP '2026-03-02 00:00:00') AS low_sla,
    (SELECT arg_max(rejection_rate_pct, metric_hour) FROM h WHERE metric_hour <= TIMESTAMP '2026-03-02 00:00:00') AS high_rejection,
    (SELECT CAST(sum(pending_tasks) AS DOUBLE) FROM s WHERE metric_hour >= TIMESTAMP '2026-03-01 23:55:00' AND metric_hour <= TIMESTAMP '2026-03-02 00:00:00') AS queue_backlog,
    (SELECT avg(processing_time_ms) FROM chat_decisions WHERE created_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 1 MINUTE AND created_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00') AS chat_latency
), l AS (
  SELECT 'high_latency' AS rule, high_latency AS value, high_latency > 500 AS f FROM v
  UNION ALL SELECT 'low_sla', low_sla, low_sla < 90 FROM v
  UNION ALL SELECT 'high_rejection', high_rejection, high_rejection > 20 FROM v
  UNION ALL SELECT 'queue_backlog', queue_backlog, queue_backlog > 100 FROM v
  UNION ALL SELECT 'chat_latency', chat_latency, chat_latency > 10 FROM v
)
SELECT rule, CAST(value AS DOUBLE) AS value, CASE WHEN value IS NULL THEN 'NoData' WHEN f THEN 'Alerting' ELSE 'OK' END AS state FROM l

WITH r AS (SELECT * FROM mod_results), c AS (SELECT * FROM chat_decisions),
h AS (SELECT message_id, ingest_ts, sent_at,
        max(sent_at) OVER (ORDER BY ingest_ts, message_id, sent_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM chat_log)
SELECT 'content' AS flow, 'outcome' AS metric, CASE WHEN decision IN ('approved', 'rejected') THEN decision ELSE 'escalated' END AS label, CAST(count(*) AS DOUBLE) AS value FROM r GROUP BY 3
UNION ALL SELECT 'content', 'tier', tier_processed, count(*) FROM r GROUP BY 3
UNION ALL SELECT 'content', 'violation', v, count(*) FROM (SELECT unnest(violations) AS v FROM r) GROUP BY 3
UNION ALL SELECT 'content', 'avg_latency_ms', '', avg(processing_time_ms) FROM r
UNION ALL SELECT 'content', 'throughput', '', count(*) / greatest(1.0, (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1000000.0) FROM r
UNION ALL SELECT 'content', 'approval_rate', '', count(*) FILTER (WHERE decision = 'approved') / greatest(1, count(*)) FROM r
UNION ALL SELECT 'chat', 'total', '', count(*) FROM c
UNION ALL SELECT 'chat', 'block_rate', '', count(*) FILTER (WHERE decision = 'rejected') / greatest(1, count(*)) FROM c
UNION ALL SELECT 'chat', 'avg_latency_ms', '', avg(processing_time_ms) FROM c
UNION ALL SELECT 'chat', 'rate_limited', '', count(*) FILTER (WHERE is_rate_limited) FROM c
UNION ALL SELECT 'chat', 'late', '', count(*) FILTER (WHERE sent_at < high - 10.0) FROM h

-- Evaluated at 2026-03-02 00:00 UTC.
WITH d AS (
  SELECT 'posts' AS table_name, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows FROM posts WHERE created_at IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'chat_log', CAST(make_timestamp(CAST(round(sent_at * 1000000) AS BIGINT)) AS DATE), count(*) FROM chat_log GROUP BY 2
  UNION ALL SELECT 'violations_log', CAST(created_at AT TIME ZONE 'UTC' AS DATE), count(*) FROM violations_log GROUP BY 2
)
SELECT table_name, day, rows, CAST(DATE '2026-03-02' - day AS INTEGER) AS age_days,
  CASE WHEN DATE '2026-03-02' - day <= 30 THEN 'hot' WHEN DATE '2026-03-02' - day <= 90 THEN 'warm'
       WHEN DATE '2026-03-02' - day <= 365 THEN 'cold' ELSE 'expired' END AS tier
FROM d

SELECT metric_hour, avg_processing_time_ms,
  avg(avg_processing_time_ms) OVER (ORDER BY metric_hour ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS moving_avg_ms
FROM {{hourly}}

-- Evaluated at 2026-03-02 00:00 UTC.
SELECT avg(compliance_pct) AS overall, avg(compliance_pct) FILTER (WHERE priority = 5) AS critical,
  avg(compliance_pct) FILTER (WHERE priority = 4) AS urgent, avg(compliance_pct) FILTER (WHERE priority = 3) AS high
FROM {{sla}} WHERE metric_hour >= TIMESTAMP '2026-03-01 00:00:00' AND metric_hour <= TIMESTAMP '2026-03-02 00:00:00'

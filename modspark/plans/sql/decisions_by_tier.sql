-- Evaluated at 2026-03-02 00:00 UTC.
WITH h AS (SELECT * FROM {{hourly}} WHERE metric_hour >= TIMESTAMP '2026-03-01 00:00:00' AND metric_hour <= TIMESTAMP '2026-03-02 00:00:00')
SELECT 'Tier 1' AS tier, CAST(coalesce(sum(tier1_decisions), 0) AS BIGINT) AS decisions FROM h
UNION ALL SELECT 'Tier 2', CAST(coalesce(sum(tier2_decisions), 0) AS BIGINT) FROM h
UNION ALL SELECT 'Tier 3', CAST(coalesce(sum(tier3_decisions), 0) AS BIGINT) FROM h

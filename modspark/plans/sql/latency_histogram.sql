WITH r AS (SELECT tier_processed AS tier, processing_time_ms / 1000.0 AS s FROM mod_results WHERE processing_time_ms IS NOT NULL),
b AS (SELECT * FROM (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05), ('0.075', 0.075), ('0.1', 0.1),
        ('0.25', 0.25), ('0.5', 0.5), ('0.75', 0.75), ('1', 1.0), ('2.5', 2.5), ('5', 5.0), ('7.5', 7.5), ('10', 10.0)) t(le, bound)),
t AS (SELECT DISTINCT tier FROM r)
SELECT t.tier, b.le, CAST((SELECT count(*) FROM r WHERE r.tier IS NOT DISTINCT FROM t.tier AND r.s <= b.bound) AS DOUBLE) AS value FROM t, b
UNION ALL SELECT tier, '+Inf', CAST(count(*) AS DOUBLE) FROM r GROUP BY tier
UNION ALL SELECT tier, 'sum', sum(s) FROM r GROUP BY tier
UNION ALL SELECT tier, 'count', CAST(count(*) AS DOUBLE) FROM r GROUP BY tier

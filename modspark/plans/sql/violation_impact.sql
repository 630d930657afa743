-- Evaluated at 2026-03-02 00:00 UTC.
SELECT user_id, count(*) AS violation_count,
  least(100.0, sum(10.0 * severity * exp(-floor((epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') - epoch_us(created_at)) / 86400000000.0) / 90.0))) AS impact
FROM violations_log WHERE created_at <= TIMESTAMPTZ '2026-03-02 00:00:00+00' GROUP BY user_id

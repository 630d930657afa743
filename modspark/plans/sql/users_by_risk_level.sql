SELECT risk_tier, count(*) AS users FROM {{risk}} GROUP BY risk_tier

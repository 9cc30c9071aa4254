-- uses: classify_risk
SELECT * EXCLUDE (risk_level) FROM classify_risk

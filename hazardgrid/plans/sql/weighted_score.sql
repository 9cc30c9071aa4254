-- uses: normalize_score
SELECT * EXCLUDE (risk_score) FROM normalize_score

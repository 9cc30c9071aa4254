-- uses: cause_stats
SELECT * FROM cause_stats ORDER BY count DESC, cause NULLS LAST LIMIT 30

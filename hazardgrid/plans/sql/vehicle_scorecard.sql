-- uses: fixes
SELECT
    fleet_id,
    vehicle_id,
    count(*) AS fixes,
    count(*) FILTER (hour(pinged_at) <= 5) AS night_fixes,
    count(*) FILTER (score >= 40) AS risky_fixes,
    count(*) FILTER (speeding) AS speeding_fixes,
    count(*) FILTER (score >= 40 AND speeding) AS risky_speeding_fixes,
    rank() OVER (PARTITION BY fleet_id ORDER BY risky_speeding_fixes / count(*) DESC) AS fleet_rank
FROM (SELECT *, isfinite(speed_kmh) AND speed_kmh > avg_speed_limit AS speeding FROM fixes)
GROUP BY fleet_id, vehicle_id

-- uses: radius_summary, nearest_cell
SELECT * FROM radius_summary LEFT JOIN nearest_cell USING (point_id)

-- uses: risk_grid
-- Every cell with itself and with each cell that touches it at a side or corner.
SELECT a AS cell, b AS other
FROM risk_grid a JOIN risk_grid b ON b.grid_lat BETWEEN a.grid_lat - 0.015 AND a.grid_lat + 0.015
WHERE abs(a.grid_lng - b.grid_lng) < 0.015

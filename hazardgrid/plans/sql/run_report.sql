-- uses: riskiest_cells, run_totals
SELECT c.*, t.* FROM run_totals t LEFT JOIN riskiest_cells c ON true

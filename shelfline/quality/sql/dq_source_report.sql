-- uses: tested_source_cells
SELECT column_name, test_name, count(*) FILTER (failed) AS failures FROM tested_source_cells GROUP BY ALL

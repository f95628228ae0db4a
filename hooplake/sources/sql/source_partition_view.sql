-- uses: scan_gamelog_csv
SELECT partition_0 FROM scan_gamelog_csv

-- uses: landed_gamelogs
SELECT season AS partition_0 FROM landed_gamelogs

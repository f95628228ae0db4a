-- uses: landed_gamelogs
SELECT * FROM landed_gamelogs WHERE game_date = '2025-12-25'

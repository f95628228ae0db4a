-- uses: labelled_deliveries
SELECT game_id, team_id, game_date, season FROM labelled_deliveries

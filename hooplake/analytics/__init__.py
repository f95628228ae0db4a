"""Reports on teams, games, possessions, lineups and players."""

"""Jobs that ingest the box score and play-by-play feeds into the raw lake."""

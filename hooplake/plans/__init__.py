"""The warehouse models (staging, possessions, standings, payments) and the jobs that build them."""

SELECT DISTINCT * FROM play_refetch QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY gameid)

SELECT * EXCLUDE (user_hash) FROM user_stats

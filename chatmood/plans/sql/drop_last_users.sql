SELECT tail_size, user_hash, total_messages
FROM user_stats, (VALUES (1000000), (100)) AS tails(tail_size)
QUALIFY row_number() OVER (PARTITION BY tail_size ORDER BY total_messages, user_hash DESC) > tail_size

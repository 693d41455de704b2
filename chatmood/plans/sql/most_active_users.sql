SELECT row_number() OVER (ORDER BY total_messages DESC, user_hash)::INT AS place, *
FROM user_stats
QUALIFY place <= 20

SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY count(*) DESC, emote)::INT AS place, emote,
  count(*) AS n_messages, count(DISTINCT user_hash) AS n_users, avg(sentiment) AS avg_sentiment
FROM held
GROUP BY channel, emote
QUALIFY place <= 5

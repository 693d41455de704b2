WITH homes AS (
  SELECT user_hash, count(*) AS n_channels, first(channel ORDER BY n DESC, channel) AS home_channel
  FROM (SELECT user_hash, channel, count(*) AS n FROM messages GROUP BY ALL)
  GROUP BY user_hash
)
SELECT user_hash, n_channels, home_channel,
  count(*) FILTER (channel = home_channel) / count(*) AS home_share,
  avg(sentiment) FILTER (channel = home_channel) AS home_sentiment,
  avg(sentiment) FILTER (channel <> home_channel) AS away_sentiment
FROM homes JOIN scored USING (user_hash)
GROUP BY ALL

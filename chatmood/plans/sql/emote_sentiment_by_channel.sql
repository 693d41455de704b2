SELECT channel, emote, n_messages, avg_sentiment, channel_sentiment, pooled_sentiment
FROM (SELECT channel, emote, count(*) AS n_messages, avg(sentiment) AS avg_sentiment FROM held GROUP BY ALL)
JOIN (SELECT channel, avg_sentiment AS channel_sentiment FROM channel_stats) USING (channel)
JOIN (SELECT emote, avg(sentiment) AS pooled_sentiment FROM held GROUP BY emote) USING (emote)

SELECT row_number() OVER (ORDER BY avg_sentiment DESC, channel) AS place, channel, avg_sentiment, total_chatters
FROM channel_stats

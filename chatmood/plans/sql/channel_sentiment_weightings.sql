WITH users AS (SELECT channel, avg(sentiment) AS mean, count(*) AS n FROM scored GROUP BY channel, user_hash),
distinct_texts AS (SELECT DISTINCT channel, message, sentiment FROM scored)
SELECT channel, avg_sentiment AS by_message, by_user, by_text, top_user_messages / total_messages AS top_user_share
FROM channel_stats
JOIN (SELECT channel, avg(mean) AS by_user, max(n) AS top_user_messages FROM users GROUP BY channel) USING (channel)
JOIN (SELECT channel, avg(sentiment) AS by_text FROM distinct_texts GROUP BY channel) USING (channel)

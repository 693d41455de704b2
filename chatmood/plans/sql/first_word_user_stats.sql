SELECT user_hash, avg(sentiment) AS avg_sentiment, count(*) AS total_messages,
  count(DISTINCT message) AS uniq_messages, uniq_messages / total_messages AS uniqueness
FROM (SELECT user_hash, split_part(message, ' ', 1) AS message FROM messages) JOIN text_scores USING (message)
GROUP BY user_hash

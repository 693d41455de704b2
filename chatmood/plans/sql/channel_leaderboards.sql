SELECT side, row_number() OVER (PARTITION BY side ORDER BY direction * avg_sentiment, channel)::INT AS place,
  channel, avg_sentiment, total_chatters
FROM channel_stats, (VALUES ('positive', -1), ('negative', 1)) AS sides(side, direction)
QUALIFY place <= 10

SELECT side, row_number() OVER (PARTITION BY side ORDER BY direction * avg_sentiment, emote)::INT AS place,
  emote, avg_sentiment, n_messages, name_sentiment
FROM emote_sentiment, (VALUES ('positive', -1), ('negative', 1)) AS sides(side, direction)
QUALIFY place <= 10

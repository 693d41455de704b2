SELECT channel, count(*) AS n_messages, avg(scored.sentiment) AS whole_sentiment,
  avg(shortened.sentiment) AS first_word_sentiment,
  count(*) FILTER (scored.label <> shortened.label) AS n_flipped
FROM scored JOIN text_scores AS shortened ON shortened.message = split_part(scored.message, ' ', 1)
GROUP BY channel

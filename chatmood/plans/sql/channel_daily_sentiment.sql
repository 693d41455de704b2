WITH days AS (
  SELECT channel, sent_at::DATE AS chat_day, count(*) AS n_messages, count(DISTINCT user_hash) AS n_chatters,
    avg(sentiment) AS avg_sentiment
  FROM scored
  WHERE sent_at IS NOT NULL
  GROUP BY ALL
)
SELECT days.*, avg(sentiment) AS week_sentiment
FROM days JOIN scored ON scored.channel = days.channel AND sent_at::DATE BETWEEN chat_day - 6 AND chat_day
GROUP BY ALL

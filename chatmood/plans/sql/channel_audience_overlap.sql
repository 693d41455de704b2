WITH members AS (SELECT DISTINCT channel, user_hash FROM messages),
pairs AS (
  SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared_chatters
  FROM members AS a JOIN members AS b ON a.user_hash = b.user_hash AND a.channel < b.channel
  GROUP BY ALL
  HAVING count(*) >= 5
)
SELECT pairs.*, shared_chatters / (a.total_chatters + b.total_chatters - shared_chatters) AS jaccard,
  a.avg_sentiment - b.avg_sentiment AS sentiment_gap
FROM pairs JOIN channel_stats AS a ON a.channel = channel_a JOIN channel_stats AS b ON b.channel = channel_b

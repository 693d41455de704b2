WITH RECURSIVE members AS (SELECT DISTINCT channel, user_hash FROM messages),
pairs AS (
  SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared_chatters
  FROM members AS a JOIN members AS b ON a.user_hash = b.user_hash AND a.channel <> b.channel
  GROUP BY ALL
  HAVING count(*) >= 5
),
links AS (
  SELECT channel_a, channel_b
  FROM pairs JOIN channel_stats AS a ON a.channel = channel_a JOIN channel_stats AS b ON b.channel = channel_b
  WHERE 20 * shared_chatters >= a.total_chatters + b.total_chatters - shared_chatters
),
reachable(channel, other) AS (
  SELECT channel, channel FROM channel_stats
  UNION
  SELECT channel, channel_b FROM reachable JOIN links ON channel_a = other
),
labels AS (SELECT channel, min(other) AS community FROM reachable GROUP BY channel)
SELECT channel, community, n_channels, community_sentiment
FROM labels JOIN (
  SELECT community, count(DISTINCT channel) AS n_channels, avg(sentiment) AS community_sentiment
  FROM labels JOIN scored USING (channel)
  GROUP BY community
) USING (community)

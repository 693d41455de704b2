WITH segments AS (
  SELECT channel, 'lang' AS facet, coalesce(lower(lang), 'unknown') AS segment FROM metadata
  UNION
  SELECT channel, 'mature', coalesce(lower(mature), 'unknown') FROM metadata
  UNION
  SELECT channel, 'viewers', CASE
    WHEN average_viewers IS NULL THEN 'unknown'
    WHEN average_viewers < 100 THEN 'small'
    WHEN average_viewers < 1000 THEN 'medium'
    ELSE 'large' END
  FROM metadata
)
SELECT facet, segment, count(DISTINCT channel) AS n_channels, count(*) AS n_messages,
  count(DISTINCT user_hash) AS n_chatters, avg(sentiment) AS avg_sentiment
FROM scored JOIN segments USING (channel)
GROUP BY facet, segment

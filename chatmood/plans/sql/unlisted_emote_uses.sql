WITH listings AS (SELECT DISTINCT channel, emote, true AS listed FROM list_entries)
SELECT emote, count(listed) AS n_listed, count(*) - count(listed) AS n_unlisted,
  count(DISTINCT channel) FILTER (listed IS NULL) AS n_channels,
  avg(sentiment) FILTER (listed IS NULL) AS unlisted_sentiment
FROM tokens LEFT JOIN listings USING (channel, emote)
WHERE emote IN (SELECT emote FROM list_entries)
GROUP BY emote
HAVING n_unlisted > 0

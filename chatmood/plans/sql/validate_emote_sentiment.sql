WITH judged AS (
  SELECT emote, count(*) AS n, avg(CASE verdict WHEN 'POSITIVE' THEN 1 ELSE -1 END) AS human_sentiment
  FROM (SELECT verdict, unnest(list_distinct(string_split(message, ' '))) AS emote FROM labeled_messages)
  WHERE verdict IN ('POSITIVE', 'NEGATIVE')
  GROUP BY emote
)
SELECT emote, avg_sentiment, name_sentiment, coalesce(n, 0) AS n_examples, human_sentiment,
  avg_sentiment * nullif(human_sentiment, 0) > 0 AS context_agrees,
  name_sentiment * nullif(human_sentiment, 0) > 0 AS name_agrees
FROM emote_sentiment LEFT JOIN judged USING (emote)

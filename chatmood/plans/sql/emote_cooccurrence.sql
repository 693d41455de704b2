WITH singles AS (SELECT emote, count(*) AS n FROM held GROUP BY emote),
pairs AS (
  SELECT a.emote AS emote_a, b.emote AS emote_b, count(*) AS n_messages, avg(a.sentiment) AS avg_sentiment
  FROM held AS a JOIN held AS b USING (file_name, line_no)
  WHERE a.emote < b.emote
  GROUP BY ALL
)
SELECT pairs.*, n_messages * (SELECT count(DISTINCT (file_name, line_no)) FROM held) / (a.n * b.n) AS lift
FROM pairs JOIN singles AS a ON a.emote = emote_a JOIN singles AS b ON b.emote = emote_b

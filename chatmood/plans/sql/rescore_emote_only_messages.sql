WITH mixed AS (SELECT DISTINCT file_name, line_no FROM tokens ANTI JOIN held USING (file_name, line_no, emote)),
contexts AS (
  SELECT emote, avg(sentiment) AS context FROM held SEMI JOIN mixed USING (file_name, line_no) GROUP BY emote
)
SELECT file_name, line_no, sentiment, count(*)::INT AS n_emotes, avg(context) AS context_sentiment
FROM held ANTI JOIN mixed USING (file_name, line_no) LEFT JOIN contexts USING (emote)
GROUP BY ALL

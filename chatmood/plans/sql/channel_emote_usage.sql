WITH with_emotes AS (SELECT DISTINCT file_name, line_no, true AS holds FROM held)
SELECT channel,
  (SELECT count(DISTINCT emote) FROM list_entries WHERE list_entries.channel = scored.channel) AS n_listed,
  (SELECT count(DISTINCT emote) FROM held WHERE held.channel = scored.channel) AS n_used,
  count(*) AS n_messages, count(holds) AS n_emote_messages,
  avg(sentiment) FILTER (holds) AS sentiment_with, avg(sentiment) FILTER (holds IS NULL) AS sentiment_without
FROM scored LEFT JOIN with_emotes USING (file_name, line_no)
GROUP BY channel

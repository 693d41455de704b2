WITH minutes AS (
  SELECT channel, date_trunc('minute', sent_at) AS minute_start, count(*) AS n_messages,
    avg(sentiment) AS avg_sentiment
  FROM scored
  WHERE sent_at IS NOT NULL
  GROUP BY ALL
),
leading_emotes AS (
  SELECT channel, minute_start, first(emote ORDER BY n DESC, emote) AS top_emote
  FROM (SELECT channel, date_trunc('minute', sent_at) AS minute_start, emote, count(*) AS n FROM held GROUP BY ALL)
  GROUP BY ALL
)
SELECT *
FROM minutes LEFT JOIN leading_emotes USING (channel, minute_start)
WINDOW same_day AS (PARTITION BY channel, minute_start::DATE)
QUALIFY n_messages >= 10 AND n_messages * count(*) OVER same_day >= 3 * sum(n_messages) OVER same_day

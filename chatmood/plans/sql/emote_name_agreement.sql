SELECT pow(10, floor(log10(n_messages + 0.5)))::BIGINT AS usage_band, count(*) AS n_emotes,
  count(*) FILTER (avg_sentiment * name_sentiment > 0) AS n_same_sign,
  avg(abs(avg_sentiment - name_sentiment)) AS mean_gap,
  nullif(corr(avg_sentiment, name_sentiment), 'NaN') AS r
FROM emote_sentiment
GROUP BY usage_band

SELECT emote, count(*) AS n_messages, avg(sentiment) AS avg_sentiment,
  avg_sentiment - 1.96 * stddev_samp(sentiment) / sqrt(n_messages) AS ci_low,
  avg_sentiment + 1.96 * stddev_samp(sentiment) / sqrt(n_messages) AS ci_high,
  CASE WHEN ci_low > 0 THEN 'positive' WHEN ci_high < 0 THEN 'negative' ELSE 'unclear' END AS leaning
FROM held
GROUP BY emote

SELECT channel, count(*) AS n_messages, avg(sentiment) AS model_mean, avg(baseline) AS baseline_mean,
  row_number() OVER (ORDER BY avg(sentiment) DESC, channel) AS model_place,
  row_number() OVER (ORDER BY avg(baseline) DESC, channel) AS baseline_place
FROM scored
GROUP BY channel

WITH residuals AS (
  SELECT channel, sum(sentiment - avg_sentiment) AS residual
  FROM scored JOIN channel_stats USING (channel)
  GROUP BY channel, user_hash
),
scatters AS (
  SELECT channel, sqrt(count(*) / nullif(count(*) - 1, 0) * sum(residual * residual)) AS scatter,
    nullif(count(*) - 1, 0) AS degrees,
    coalesce(
      [12.706205, 4.302653, 3.182446, 2.776445, 2.570582, 2.446912, 2.364624, 2.306004, 2.262157, 2.228139][degrees],
      1.959964 + 2.372271 / degrees + 2.822499 / degrees ** 2 + 2.555850 / degrees ** 3 + 1.589534 / degrees ** 4
    ) AS t
  FROM residuals
  GROUP BY channel
)
SELECT channel, total_messages AS n_messages, total_chatters AS n_chatters, avg_sentiment,
  avg_sentiment - t * scatter / total_messages AS ci_low,
  avg_sentiment + t * scatter / total_messages AS ci_high,
  CASE WHEN ci_low > 0 THEN 'positive' WHEN ci_high < 0 THEN 'negative' ELSE 'unclear' END AS leaning
FROM channel_stats JOIN scatters USING (channel)

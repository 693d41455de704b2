SELECT 'average_viewers' AS measure, nullif(corr(average_viewers, avg_sentiment), 'NaN') AS r,
  count(average_viewers) AS n
FROM channel_stats JOIN metadata USING (channel)
UNION ALL
SELECT 'watchtime', nullif(corr(watchtime, avg_sentiment), 'NaN'), count(watchtime)
FROM channel_stats JOIN metadata USING (channel)

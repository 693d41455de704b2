WITH means AS (
  SELECT 'emote_histogram' AS section, avg_sentiment FROM emote_sentiment
  UNION ALL SELECT 'channel_histogram', avg_sentiment FROM channel_stats
),
sampled AS (FROM population_users WHERE population = 'sample'),
trends AS (
  SELECT 'trend_uniqueness' AS section, regr_slope(uniqueness, avg_sentiment) AS slope,
    regr_intercept(uniqueness, avg_sentiment) AS intercept, regr_r2(uniqueness, avg_sentiment) AS r2
  FROM sampled
  UNION ALL
  SELECT 'trend_total_messages', regr_slope(total_messages, avg_sentiment),
    regr_intercept(total_messages, avg_sentiment), regr_r2(total_messages, avg_sentiment)
  FROM sampled
),
box AS (
  SELECT q1, median, q3,
    least(q1, min(total_messages) FILTER (total_messages >= fence_lo)) AS whisker_lo,
    greatest(q3, max(total_messages) FILTER (total_messages <= fence_hi)) AS whisker_hi,
    count(*) FILTER (total_messages NOT BETWEEN fence_lo AND fence_hi) AS n_outliers
  FROM boxes LEFT JOIN sampled USING (population)
  WHERE population = 'sample'
  GROUP BY q1, median, q3
)
SELECT section, bin::VARCHAR AS item, (
  SELECT count(*)::DOUBLE FROM means
  WHERE means.section = sections.section AND avg_sentiment >= bin_lo
    AND (avg_sentiment < bin_hi OR bin = 49 AND avg_sentiment = bin_hi)) AS figure
FROM bins, (VALUES ('emote_histogram'), ('channel_histogram')) AS sections(section)
UNION ALL SELECT 'shape', 'users', count(*) FROM user_stats
UNION ALL SELECT 'shape', 'sampled_users', count(*) FROM sampled
UNION ALL SELECT section, item, nullif(figure, 'NaN')
  FROM trends UNPIVOT INCLUDE NULLS (figure FOR item IN (slope, intercept, r2))
UNION ALL SELECT 'box', item, figure
  FROM box UNPIVOT INCLUDE NULLS (figure FOR item IN (q1, median, q3, whisker_lo, whisker_hi, n_outliers))

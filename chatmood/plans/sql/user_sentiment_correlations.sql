SELECT 'uniqueness' AS measure, nullif(corr(uniqueness, avg_sentiment), 'NaN') AS r, count(*) AS n FROM user_stats
UNION ALL
SELECT 'total_messages', nullif(corr(total_messages, avg_sentiment), 'NaN'), count(*) FROM user_stats

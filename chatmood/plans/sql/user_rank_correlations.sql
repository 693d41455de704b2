WITH ranks AS (
  SELECT (rank() OVER (ORDER BY avg_sentiment) + count(*) OVER (ORDER BY avg_sentiment)) / 2 AS sentiment,
    (rank() OVER (ORDER BY uniqueness) + count(*) OVER (ORDER BY uniqueness)) / 2 AS variety,
    (rank() OVER (ORDER BY total_messages) + count(*) OVER (ORDER BY total_messages)) / 2 AS activity
  FROM user_stats
)
SELECT 'uniqueness' AS measure, nullif(corr(variety, sentiment), 'NaN') AS rho, count(*) AS n FROM ranks
UNION ALL
SELECT 'total_messages', nullif(corr(activity, sentiment), 'NaN'), count(*) FROM ranks

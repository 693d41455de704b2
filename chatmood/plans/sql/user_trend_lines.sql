WITH points AS (
  SELECT population, measure, avg_sentiment AS x,
    CASE measure WHEN 'uniqueness' THEN uniqueness ELSE total_messages END AS y
  FROM populations LEFT JOIN population_users USING (population),
    (VALUES ('uniqueness'), ('total_messages')) AS measures(measure)
)
SELECT population, measure,
  CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
  CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN min(x) < max(x) THEN regr_r2(y, x) END AS r2,
  count(x) AS n
FROM points
GROUP BY population, measure

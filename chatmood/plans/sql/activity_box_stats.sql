SELECT population, count(user_hash) AS n, q1, median, q3,
  least(q1, min(total_messages) FILTER (total_messages >= fence_lo)) AS whisker_lo,
  greatest(q3, max(total_messages) FILTER (total_messages <= fence_hi)) AS whisker_hi,
  count(*) FILTER (total_messages NOT BETWEEN fence_lo AND fence_hi) AS n_outliers
FROM boxes LEFT JOIN population_users USING (population)
GROUP BY population, q1, median, q3

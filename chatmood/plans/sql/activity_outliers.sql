SELECT population, user_hash, CASE WHEN total_messages > fence_hi THEN 'high' ELSE 'low' END AS side,
  total_messages, uniqueness
FROM boxes JOIN population_users USING (population)
WHERE total_messages NOT BETWEEN fence_lo AND fence_hi

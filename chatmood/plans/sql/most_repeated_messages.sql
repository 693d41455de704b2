SELECT row_number() OVER (ORDER BY count(*) DESC, message)::INT AS place, message, count(*) AS n_messages,
  count(DISTINCT user_hash) AS n_users, count(DISTINCT channel) AS n_channels, sentiment
FROM scored
GROUP BY message, sentiment
HAVING count(*) > 1
QUALIFY place <= 100

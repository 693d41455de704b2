SELECT least(floor((avg_sentiment + 1) * 10), 19)::INT AS sentiment_cell,
  least(10 * uniq_messages // total_messages, 9)::INT AS uniqueness_cell,
  count(*) AS n_users, sum(total_messages)::BIGINT AS n_messages
FROM user_stats
GROUP BY ALL

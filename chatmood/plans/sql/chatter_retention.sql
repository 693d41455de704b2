WITH weekly AS (
  SELECT channel, user_hash, date_trunc('week', sent_at)::DATE AS week, count(*) AS n, sum(sentiment) AS total
  FROM scored WHERE sent_at IS NOT NULL GROUP BY ALL
),
members AS (
  SELECT channel, user_hash, min(week) AS cohort_week,
    CASE WHEN arg_min(total, week) < 0 THEN 'negative' ELSE 'positive' END AS first_mood
  FROM weekly GROUP BY channel, user_hash
),
sizes AS (SELECT channel, cohort_week, first_mood, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT channel, cohort_week, first_mood, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_size,
  count(*) AS n_active, count(*) / cohort_size AS retention, sum(total) / sum(n) AS avg_sentiment
FROM weekly JOIN members USING (channel, user_hash) JOIN sizes USING (channel, cohort_week, first_mood)
GROUP BY channel, cohort_week, first_mood, weeks_later, cohort_size

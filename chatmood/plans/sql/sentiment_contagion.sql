WITH timed AS MATERIALIZED (
  SELECT row_number() OVER () AS number, channel, user_hash, sent_at, sentiment FROM scored WHERE sent_at IS NOT NULL
),
contexts AS (
  SELECT own.number, avg(other.sentiment) AS x
  FROM timed AS own JOIN timed AS other ON other.channel = own.channel AND other.user_hash <> own.user_hash
    AND epoch(own.sent_at) - epoch(other.sent_at) BETWEEN 1 AND 60
  GROUP BY own.number
),
pairs AS (SELECT channel, x, CASE WHEN x IS NOT NULL THEN sentiment END AS y FROM timed LEFT JOIN contexts USING (number))
SELECT channel, count(*) AS n_messages, count(x) AS n_with_context,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_slope(y, x) END AS slope,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r
FROM pairs
GROUP BY channel

WITH counts AS (
  SELECT channel, coalesce(COLUMNS(* EXCLUDE channel), 0)
  FROM (SELECT channel, count(*) AS n_messages FROM messages GROUP BY channel)
  FULL JOIN (SELECT channel, count(*) AS metadata_rows FROM metadata GROUP BY channel) USING (channel)
  FULL JOIN (
    SELECT channel, count(*) AS list_rows, count(*) FILTER (usable) AS usable_lists FROM list_rows GROUP BY channel
  ) USING (channel)
)
SELECT *, CASE
  WHEN n_messages = 0 OR metadata_rows = 0 OR usable_lists = 0 THEN 'dropped'
  WHEN metadata_rows > 1 OR usable_lists > 1 THEN 'multiplied'
  ELSE 'ok' END AS status
FROM counts
WHERE channel IS NOT NULL

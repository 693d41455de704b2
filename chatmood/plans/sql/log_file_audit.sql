WITH files AS (SELECT file_name FROM lines UNION SELECT file_name FROM log_files),
counts AS (
  SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (parsed.line_no IS NULL) AS n_blank,
    count(*) FILTER (parsed.line_no IS NOT NULL AND message IS NULL) AS n_invalid
  FROM lines LEFT JOIN parsed USING (file_name, line_no)
  GROUP BY file_name
),
faults AS (
  SELECT file_name, count(*) AS n_messages,
    count(*) FILTER (sent_at IS NULL) AS n_bad_time,
    count(*) FILTER (channel <> split_part(file_name, '-', 1)) AS n_misfiled,
    count(*) - count(DISTINCT (log_date, log_time, channel, user_hash, message)) AS n_repeated
  FROM messages
  GROUP BY file_name
)
SELECT file_name, file_name IN (SELECT file_name FROM log_files) AS is_listed, coalesce(COLUMNS('^n_.*'), 0)
FROM files LEFT JOIN counts USING (file_name) LEFT JOIN faults USING (file_name)

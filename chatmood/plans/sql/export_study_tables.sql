WITH widths(table_name, n_columns) AS (
  VALUES ('messages', 6), ('emote_messages', 3), ('emote_sentiment', 4), ('metadata', 8), ('emote_lists', 3),
    ('users', 5), ('channels', 4)
),
written(table_name, text) AS (
  SELECT 'messages', message FROM messages
  UNION ALL SELECT 'emote_messages', message FROM matches GROUP BY file_name, line_no, list_no, message
  UNION ALL SELECT 'emote_sentiment', emote FROM emote_sentiment
  UNION ALL SELECT 'metadata', channel FROM metadata
  UNION ALL SELECT 'emote_lists', channel FROM usable_lists
  UNION ALL SELECT 'users', user_hash FROM user_stats
  UNION ALL SELECT 'channels', channel FROM channel_stats
)
SELECT table_name, count(written.table_name) AS n_rows, n_columns,
  coalesce(sum(length(text)), 0)::BIGINT AS text_chars
FROM widths LEFT JOIN written USING (table_name)
GROUP BY table_name, n_columns

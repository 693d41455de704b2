SELECT split_part(file_name, '-', 1) AS channel, count(*) AS n_files,
  min(file_name) AS first_file, max(file_name) AS last_file
FROM log_files
GROUP BY channel

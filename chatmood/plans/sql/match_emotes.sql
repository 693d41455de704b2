SELECT file_name, line_no, channel, message, sentiment, list(emote ORDER BY emote) AS emotes_in_msg
FROM matches
GROUP BY file_name, line_no, channel, message, sentiment, list_no

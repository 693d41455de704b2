SELECT channel, avg_sentiment, total_chatters, average_viewers, watchtime, emote_count FROM audience_profile

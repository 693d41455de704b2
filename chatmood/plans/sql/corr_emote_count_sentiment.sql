SELECT 'with_metadata' AS population, nullif(corr(emote_count, avg_sentiment), 'NaN') AS r, count(*) AS n
FROM audience_profile
UNION ALL
SELECT 'all_listed', nullif(corr(emote_count, avg_sentiment), 'NaN'), count(*)
FROM channel_stats JOIN usable_lists USING (channel)

SELECT row_number() OVER (ORDER BY avg_sentiment DESC, emote) AS place, * FROM emote_sentiment

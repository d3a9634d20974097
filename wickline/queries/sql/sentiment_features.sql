-- uses: series, mentions, headline_tones
WITH news AS (SELECT * FROM mentions JOIN headline_tones USING (headline_id))
SELECT s.symbol, ts, count(*) FILTER (n.received_at > ts - INTERVAL 60 MINUTES) AS n_news,
       coalesce(avg(sentiment) FILTER (n.received_at > ts - INTERVAL 60 MINUTES), 0) AS mean_sentiment,
       arg_max(sentiment, (n.received_at, headline_id)) AS last_sentiment
FROM series s LEFT JOIN news n ON n.symbol = s.symbol AND n.received_at <= ts
GROUP BY s.symbol, ts

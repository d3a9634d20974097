-- uses: series
SELECT width_minutes, symbol, time_bucket(to_minutes(width_minutes), ts) AS bucket_start,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS n_bars
FROM (SELECT *, unnest([1, 5, 30]) AS width_minutes FROM series)
GROUP BY ALL

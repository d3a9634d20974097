-- uses: series
SELECT date, (row_number() OVER (ORDER BY date) - 1)::INT AS day_idx, count(*) AS n_bars,
       count(DISTINCT symbol) AS n_symbols, min(ts) AS first_ts, max(ts) AS last_ts, sum(volume)::BIGINT AS total_volume
FROM series
GROUP BY date

-- uses: timed_feed_lines, universe
SELECT ts, open, high, low, close, volume, symbol
FROM timed_feed_lines JOIN universe USING (symbol)
WHERE ts >= TIMESTAMPTZ '2024-03-08 20:00:00+00' AND ts < TIMESTAMPTZ '2024-03-15 20:00:00+00'

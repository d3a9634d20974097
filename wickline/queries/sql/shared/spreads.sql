-- uses: series
SELECT symbol, median((high - low) / close) / 2 AS spread FROM series WHERE close > 0 AND high >= low GROUP BY ALL

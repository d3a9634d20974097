-- uses: featured
SELECT symbol, ts, next_ts, fut_ret, y FROM featured WHERE scope = 'live' AND next_ts IS NOT NULL

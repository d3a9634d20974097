-- uses: featured
SELECT symbol, ts, COLUMNS('^ret_lag'), COLUMNS('^range_lag'), COLUMNS('^vol_lag'), COLUMNS('^volz_lag')
FROM featured
WHERE scope = 'live'

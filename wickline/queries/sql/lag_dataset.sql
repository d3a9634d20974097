-- uses: lag_table
SELECT * EXCLUDE (date, next_ts) FROM lag_table

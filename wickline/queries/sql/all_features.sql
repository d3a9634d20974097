-- uses: feature_table
SELECT * EXCLUDE (fut_ret, y) FROM feature_table

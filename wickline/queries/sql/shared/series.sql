-- uses: clean_deliveries
SELECT * FROM clean_deliveries
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY bar_id DESC) = 1

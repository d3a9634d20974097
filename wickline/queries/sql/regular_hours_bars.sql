-- uses: clean_deliveries
SELECT bar_id, symbol, ts, volume, ny_weekday, ny_minute FROM clean_deliveries WHERE regular

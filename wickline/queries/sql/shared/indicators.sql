-- uses: vwap_distance, rsi, ema_macd, sma_bollinger, momentum_five_minute_label
SELECT *
FROM vwap_distance
LEFT JOIN rsi USING (symbol, ts)
LEFT JOIN ema_macd USING (symbol, ts)
LEFT JOIN sma_bollinger USING (symbol, ts)
LEFT JOIN momentum_five_minute_label USING (symbol, ts)

-- uses: candle_layouts, csv_lines
SELECT file_id, line_no, written_symbol AS symbol, times[strict_place] AS ts, open, high, low, close, volume
FROM csv_lines JOIN candle_layouts USING (file_id)
WHERE kind = 'candle' AND strict_place IS NOT NULL

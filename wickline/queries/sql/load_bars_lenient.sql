-- uses: candle_layouts, csv_lines
SELECT file_id, line_no, written_symbol AS symbol, times[lenient_place] AS ts, open, high, low, close, volume
FROM csv_lines JOIN candle_layouts USING (file_id)
WHERE kind = 'candle' AND len(missing) = 0
QUALIFY sum(n_bad_vital_numbers) OVER (PARTITION BY file_id) = 0

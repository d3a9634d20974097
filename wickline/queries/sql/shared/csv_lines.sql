-- uses: csv_cells
SELECT kind, file_id, line_no,
       max(text) FILTER (name = 'symbol') AS written_symbol,
       list(as_time ORDER BY place) AS times,
       max(as_time) FILTER (name = 'Datetime') AS ts,
       max(as_price) FILTER (name = 'Open') AS open, max(as_price) FILTER (name = 'High') AS high,
       max(as_price) FILTER (name = 'Low') AS low, max(as_price) FILTER (name = 'Close') AS close,
       max(as_volume) FILTER (name = 'Volume') AS volume,
       count(*) FILTER (bad_number AND name IN ('Open', 'High', 'Low', 'Close', 'Volume')) AS n_bad_numbers,
       count(*) FILTER (bad_number AND name IN ('High', 'Low', 'Close', 'Volume')) AS n_bad_vital_numbers
FROM csv_cells
GROUP BY kind, file_id, line_no

-- uses: candle_layouts, csv_lines
SELECT file_id, count(line_no) AS n_lines,
       header[strict_place] AS strict_column, header[lenient_place] AS lenient_column,
       count(line_no) - count(times[lenient_place]) AS n_bad_times,
       coalesce(array_to_string(missing, ','), '') AS missing_columns
FROM candle_layouts LEFT JOIN (SELECT * FROM csv_lines WHERE kind = 'candle') USING (file_id)
GROUP BY file_id, header, strict_place, lenient_place, missing

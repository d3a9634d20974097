-- uses: csv_lines
SELECT csv_lines.*, symbol, fetched_at
FROM csv_lines JOIN feed_files USING (file_id)
WHERE kind = 'feed' AND ts IS NOT NULL

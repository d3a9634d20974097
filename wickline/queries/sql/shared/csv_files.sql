SELECT *, string_split(lines[1], ',') AS header
FROM (
    SELECT kind, file_id,
           [line FOR line IN regexp_split_to_array(coalesce(content, ''), '\r?\n') IF line <> ''] AS lines
    FROM (SELECT 'feed' AS kind, file_id, content FROM feed_files
          UNION ALL SELECT 'candle', file_id, content FROM candle_files)
)

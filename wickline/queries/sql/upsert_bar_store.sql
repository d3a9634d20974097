-- uses: series, timed_feed_lines
WITH stored AS (SELECT symbol, ts, struct_pack(open, high, low, close, volume) AS before FROM series),
fetched AS (
    SELECT symbol, ts, struct_pack(open, high, low, close, volume) AS after
    FROM timed_feed_lines
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT symbol, ts, unnest(coalesce(after, before)),
       CASE WHEN before IS NULL THEN 'inserted'
            WHEN after IS NOT NULL AND after IS DISTINCT FROM before THEN 'updated'
            ELSE 'unchanged' END AS change
FROM stored FULL JOIN fetched USING (symbol, ts)

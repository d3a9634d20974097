-- uses: clean_deliveries
SELECT * FROM (SELECT DISTINCT * FROM clean_deliveries)
WINDOW earlier AS (PARTITION BY symbol ORDER BY bar_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY coalesce(ts > max(ts) OVER earlier, true)

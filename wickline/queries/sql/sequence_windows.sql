-- uses: all_hours
SELECT symbol, ts, list(ret) OVER w AS rets, list(hl_range) OVER w AS ranges, list(volume) OVER w AS volumes, y
FROM all_hours
WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
QUALIFY fut_ret IS NOT NULL AND count(ret + hl_range + volume) OVER w = 60

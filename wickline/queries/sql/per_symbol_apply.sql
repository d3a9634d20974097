-- uses: series
WITH numbered AS (
    SELECT symbol, ts, close, row_number() OVER w AS bar_no, coalesce(close > lag(close) OVER w, false) AS rose
    FROM series
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, ts, bar_no, max(close) OVER w AS peak_close,
       (bar_no - max(bar_no) FILTER (NOT rose) OVER w)::INT AS rising_run
FROM numbered
WINDOW w AS (PARTITION BY symbol ORDER BY ts)

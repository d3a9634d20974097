-- uses: scored
WITH steps AS (
    SELECT *, abs(held - lag(held, 1, 0) OVER w) AS step, if(lead(ts) OVER w IS NULL, abs(held), 0) AS closing
    FROM (SELECT *, CASE WHEN proba > 0.55 THEN 1 WHEN proba < 0.45 THEN -1 ELSE 0 END AS held FROM scored)
    WINDOW w AS (PARTITION BY model_name, symbol, date ORDER BY ts)
),
runs AS (
    SELECT model_name, symbol, sum(step + closing) AS changes, if(held <> 0, count(*), NULL) AS bars_held
    FROM (SELECT *, sum(step) OVER (PARTITION BY model_name, symbol, date ORDER BY ts) AS run FROM steps)
    GROUP BY model_name, symbol, date, run, held
)
SELECT model_name, symbol, sum(changes)::BIGINT AS turnover, count(bars_held) AS n_trades,
       avg(bars_held) AS mean_holding_bars, max(bars_held) AS max_holding_bars
FROM runs
GROUP BY model_name, symbol

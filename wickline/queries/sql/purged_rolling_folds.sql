-- uses: lag_table
WITH numbered AS (SELECT symbol, ts, next_ts, date, dense_rank() OVER (ORDER BY date) - 1 AS idx FROM lag_table),
folds AS (
    SELECT (idx - 5)::INT AS fold, date AS test_date, min(ts) AS first_ts FROM numbered WHERE idx >= 5 GROUP BY ALL
)
SELECT fold, symbol, ts,
       CASE WHEN date < test_date THEN if(timezone('UTC', next_ts)::DATE >= test_date, 'purged', 'train')
            ELSE if(ts < first_ts + INTERVAL 60 MINUTES, 'embargoed', 'test') END AS role
FROM numbered JOIN folds ON idx BETWEEN fold AND fold + 5

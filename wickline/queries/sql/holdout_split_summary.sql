-- uses: lag_table
SELECT hours / 24 AS test_days, cutoff,
       count(*) FILTER (ts <= cutoff) AS n_train, count(*) FILTER (ts > cutoff) AS n_test,
       count(DISTINCT symbol) FILTER (ts > cutoff) AS n_test_symbols,
       avg(y) FILTER (ts <= cutoff) AS train_share_up, avg(y) FILTER (ts > cutoff) AS test_share_up
FROM (
    SELECT *, max(ts) OVER () - to_hours(hours) AS cutoff
    FROM (SELECT symbol, ts, y, unnest([6, 24, 72]) AS hours FROM lag_table)
)
GROUP BY hours, cutoff

-- uses: full_table
WITH numbered AS (SELECT symbol, date, (dense_rank() OVER (ORDER BY date) - 1)::INT AS idx FROM full_table),
folds AS (SELECT idx AS fold, unnest([1, 2]) AS horizon_days FROM (SELECT DISTINCT idx FROM numbered))
SELECT horizon_days, fold, max(date) FILTER (idx <= fold) AS train_end,
       min(date) FILTER (idx > fold) AS test_start, max(date) AS test_end,
       count(*) FILTER (idx <= fold) AS n_train, count(*) FILTER (idx > fold) AS n_test,
       count(DISTINCT symbol) FILTER (idx > fold) AS n_test_symbols
FROM folds JOIN numbered ON idx <= fold + horizon_days
GROUP BY horizon_days, fold
HAVING max(idx) = fold + horizon_days

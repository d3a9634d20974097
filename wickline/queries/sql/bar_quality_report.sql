WITH deliveries AS (
    SELECT *, count(*) AS copies FROM bars GROUP BY ALL
),
judged AS (
    SELECT *, [p FOR p IN [open, high, low, close] IF isfinite(p)] AS prices,
           bar_id < max(bar_id) OVER (PARTITION BY symbol, ts) AS revised
    FROM deliveries
)
SELECT symbol, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (ts IS NULL) AS n_no_time,
       count(*) FILTER (revised AND symbol IS NOT NULL AND ts IS NOT NULL) AS n_superseded,
       count(*) FILTER (received_at > ts + INTERVAL 10 MINUTES) AS n_late,
       count(*) FILTER (len(prices) < 4 OR volume IS NULL) AS n_incomplete,
       count(*) FILTER (list_min(prices) <= 0 OR volume < 0
                        OR len(prices) = 4 AND (high < list_max(prices) OR low > list_min(prices))) AS n_impossible
FROM judged
GROUP BY symbol

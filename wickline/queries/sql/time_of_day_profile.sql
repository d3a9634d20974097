-- uses: featured
SELECT ny_minute - 570 AS minutes_since_open, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       median(volume) AS median_volume, avg(y) AS share_up, avg((fut_ret = 0)::INT) AS share_flat,
       avg(abs(fut_ret)) AS mean_abs_ret
FROM featured
WHERE scope = 'regular_hours' AND fut_ret IS NOT NULL
GROUP BY ny_minute

-- uses: lag_table
WITH long AS (UNPIVOT lag_table ON COLUMNS('_lag[1-5]$') INTO NAME feature VALUE amount),
binned AS (
    SELECT feature, y, count(*) OVER (PARTITION BY feature) AS n,
           10 * (rank() OVER (PARTITION BY feature ORDER BY round(amount, 9)) - 1) // n AS bin
    FROM long WHERE split = 'train'
),
cells AS (
    SELECT feature, bin, count(*) / n AS p,
           sum(p) OVER (PARTITION BY feature, bin) AS p_bin, sum(p) OVER (PARTITION BY feature, y) AS p_class
    FROM binned GROUP BY feature, bin, y, n
)
SELECT feature, count(DISTINCT bin)::INT AS n_bins, sum(p * ln(p / (p_bin * p_class))) AS mutual_information
FROM cells
GROUP BY feature

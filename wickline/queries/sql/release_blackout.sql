-- uses: series
WITH important AS (SELECT release_at FROM econ_releases WHERE importance = 3),
times AS (
    SELECT ts,
           (SELECT count(*) FROM important
            WHERE release_at - INTERVAL 15 MINUTES <= ts AND ts < release_at + INTERVAL 5 MINUTES)::INT AS n_releases,
           (SELECT min(release_at) FROM important WHERE release_at >= ts) AS next_release_at
    FROM (SELECT DISTINCT ts FROM series)
)
SELECT symbol, ts, n_releases, n_releases > 0 AS blackout, next_release_at FROM series JOIN times USING (ts)

-- uses: minute_returns
SELECT symbol, minute_start, sector, ret, count(sector) OVER peers AS n_peers,
       if(sector IS NOT NULL, avg(ret) OVER peers, NULL) AS peer_ret, ret - peer_ret AS excess_ret
FROM minute_returns LEFT JOIN symbol_profiles USING (symbol)
WINDOW peers AS (
    PARTITION BY sector, minute_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)

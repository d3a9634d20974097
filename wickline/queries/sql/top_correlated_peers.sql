-- uses: peer_pairs
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)::INT AS peer_rank,
       peer, n_minutes, correlation
FROM peer_pairs
QUALIFY peer_rank <= 3

-- uses: series, peer_pairs
WITH RECURSIVE links AS MATERIALIZED (SELECT symbol, peer FROM peer_pairs WHERE correlation >= 0.35),
reach AS (
    SELECT symbol, symbol AS reached FROM series
    UNION
    SELECT reach.symbol, peer FROM reach JOIN links ON links.symbol = reached
)
SELECT symbol, min(reached) AS cluster, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS n_links
FROM reach
GROUP BY symbol

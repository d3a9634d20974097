-- uses: judged_listings
SELECT listing, raw_symbol, symbol, verdict, count(*) AS n_rows FROM judged_listings GROUP BY ALL

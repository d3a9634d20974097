-- uses: universe
SELECT symbol FROM universe

-- uses: liquidity
SELECT * FROM liquidity

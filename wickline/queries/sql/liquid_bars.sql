-- uses: series, liquidity
SELECT symbol, ts, open, high, low, close, volume FROM series JOIN liquidity USING (symbol) WHERE liquid

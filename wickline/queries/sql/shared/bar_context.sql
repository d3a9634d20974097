-- uses: indicators, calendar_session_bars, index_context, peer_returns
SELECT *
FROM indicators
LEFT JOIN calendar_session_bars USING (symbol, ts)
LEFT JOIN index_context USING (symbol, ts)
LEFT JOIN peer_returns USING (symbol, ts)

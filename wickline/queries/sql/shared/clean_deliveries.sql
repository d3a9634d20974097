SELECT bar_id, symbol, ts,
       if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close,
       volume, received_at,
       timezone('UTC', ts)::DATE AS date,
       timezone('America/New_York', ts) AS ny,
       (isodow(ny) - 1)::INT AS ny_weekday,
       (hour(ny) * 60 + minute(ny))::INT AS ny_minute,
       ny_weekday <= 4 AND ny_minute BETWEEN 570 AND 960 AS regular
FROM bars
WHERE symbol IS NOT NULL AND ts IS NOT NULL

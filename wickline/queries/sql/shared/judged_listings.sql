SELECT listing, raw_symbol,
       replace(upper(replace(regexp_replace(raw_symbol, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'),
                             'ß', 'SS')), '.', '-') AS symbol,
       CASE WHEN length(symbol) > 4 AND symbol[-1] IN ('W', 'R', 'P', 'Q') THEN 'suffix'
            WHEN regexp_full_match(symbol, '[A-Z0-9-]{1,6}') THEN 'kept'
            ELSE 'pattern' END AS verdict
FROM listings
WHERE raw_symbol IS NOT NULL

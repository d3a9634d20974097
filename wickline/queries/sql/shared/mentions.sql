SELECT DISTINCT headline_id, published_at, received_at,
       replace(upper(replace(regexp_replace(tag, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'),
                             'ß', 'SS')), '.', '-') AS symbol
FROM (SELECT *, unnest(symbols) AS tag FROM headlines)
WHERE tag IS NOT NULL

-- uses: csv_files, csv_cells
WITH spoilt AS (
    SELECT file_id, list(DISTINCT place) AS places
    FROM csv_cells
    WHERE kind = 'candle' AND text IS NOT NULL AND as_time IS NULL
    GROUP BY file_id
),
candidates AS (
    SELECT file_id, header, coalesce(places, []) AS spoilt_places,
           [list_position(header, n)
            FOR n IN ['Datetime', 'datetime', 'Date', 'date', 'timestamp', header[1]]] AS tried,
           [list_position(header, n)
            FOR n IN ['Datetime', 'datetime', 'Date', 'date', 'index', header[1]]] AS lenient
    FROM csv_files LEFT JOIN spoilt USING (file_id)
    WHERE kind = 'candle'
),
placed AS (
    SELECT file_id, header,
           [p FOR p IN tried IF p IS NOT NULL AND NOT list_contains(spoilt_places, p)][1] AS strict_place,
           [p FOR p IN lenient IF p IS NOT NULL][1] AS lenient_place
    FROM candidates
)
SELECT *, [n FOR n IN ['Open', 'High', 'Low', 'Close', 'Volume', 'symbol']
           IF coalesce(list_position(header, n) = lenient_place, true)] AS missing
FROM placed

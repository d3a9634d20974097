-- uses: csv_files
-- One row per data line and header column, with the text read as each type. A repeated name has no `name`.
WITH data_lines AS (
    SELECT kind, file_id, header, unnest(range(1, len(lines)))::INT AS line_no, unnest(lines[2:]) AS line FROM csv_files
),
cells AS (
    SELECT kind, file_id, line_no, place,
           if(list_position(header, header[place]) = place, header[place], NULL) AS name,
           nullif(string_split(line, ',')[place], '') AS text
    FROM (SELECT *, unnest(range(1, len(header) + 1)) AS place FROM data_lines)
),
matched AS (
    SELECT *, regexp_extract(text,
        '^((?:19|20)\d\d-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
        || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$', ['day', 'clock', 'sign', 'hours', 'minutes']) AS piece
    FROM cells
),
zoned AS (
    SELECT *, coalesce(try_cast(piece.hours AS INT) * 60 + try_cast(piece.minutes AS INT), 0) AS shift FROM matched
)
SELECT kind, file_id, line_no, place, name, text,
       if(shift <= 18 * 60, timezone('UTC', try_cast(trim(piece.day || ' ' || piece.clock) AS TIMESTAMP)
                                            - to_minutes(if(piece.sign = '-', -shift, shift))), NULL) AS as_time,
       if(regexp_full_match(text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE)),
          try_cast(text AS DOUBLE), NULL) AS as_price,
       if(regexp_full_match(text, '[+-]?\d{1,15}(\.0)?'), try_cast(text AS BIGINT), NULL) AS as_volume,
       text IS NOT NULL AND if(name = 'Volume', as_volume, as_price) IS NULL AS bad_number
FROM zoned

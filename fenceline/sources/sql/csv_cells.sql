-- Every value of every routed upload; `row_num` 0 is the header.
-- A line break or comma separates only where an even number of quotes precedes it.
-- uses: current_uploads
WITH lines AS (
    SELECT object_key, source, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS pieces
          FROM current_uploads WHERE source IS NOT NULL)
),
closed_lines AS (
    SELECT *, sum(len(string_split(piece, '"')) - 1) OVER (PARTITION BY object_key ORDER BY place) % 2 = 0 AS closed
    FROM lines
),
texts AS (
    SELECT object_key, source, ends_at, regexp_replace(string_agg(piece, chr(10) ORDER BY place), '\r$', '') AS text
    FROM (SELECT *, min(place) FILTER (closed) OVER (PARTITION BY object_key ORDER BY place DESC) AS ends_at
          FROM closed_lines)
    GROUP BY ALL
    HAVING text <> ''
),
parts AS (
    SELECT object_key, source, row_num, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, string_split(text, ',') AS pieces,
                 row_number() OVER (PARTITION BY object_key ORDER BY ends_at) - 1 AS row_num
          FROM texts)
),
closed_parts AS (
    SELECT *,
           sum(len(string_split(piece, '"')) - 1) OVER (PARTITION BY object_key, row_num ORDER BY place) % 2 = 0
               AS closed
    FROM parts
),
cells AS (
    SELECT object_key, source, row_num, ends_at, string_agg(piece, ',' ORDER BY place) AS text
    FROM (SELECT *, min(place) FILTER (closed) OVER (PARTITION BY object_key, row_num ORDER BY place DESC) AS ends_at
          FROM closed_parts)
    GROUP BY ALL
)
SELECT object_key, source, row_num,
       row_number() OVER (PARTITION BY object_key, row_num ORDER BY ends_at) AS place,
       if(starts_with(text, '"'), replace(text[2:-2], '""', '"'), text) AS value
FROM cells

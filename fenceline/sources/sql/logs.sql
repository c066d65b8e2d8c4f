-- `normalized` records with typed numbers, the bytes that each moved, and its day and hour as text.
-- uses: normalized
WITH typed AS (
    SELECT * EXCLUDE (src_port, dst_port, bytes_sent, bytes_received, bytes_transferred, bytes, packets,
                      session_duration_sec, duration_sec),
           try_cast(regexp_extract(COLUMNS('_port$'), '^[+-]?\d+$') AS INTEGER),
           try_cast(regexp_extract(COLUMNS('^(bytes.*|packets|session_duration_sec)$'), '^[+-]?\d+$') AS BIGINT),
           try_cast(regexp_extract(duration_sec, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS duration
    FROM normalized
)
SELECT * EXCLUDE (duration),
       if(isfinite(duration), duration, NULL) AS duration_sec,
       coalesce(bytes_sent + bytes_received, bytes_transferred, bytes) AS moved,
       left("timestamp", 10) AS day,
       left("timestamp", 13) AS hour
FROM typed

-- `records` with missing fields as null, normal timestamps and outcomes, and their issues counted.
-- uses: source_fields
WITH cleaned AS (
    SELECT COLUMNS('^(source|file_key|row_num|uploaded_at|reuploaded|survives)$'),
           nullif(COLUMNS(lambda c: c NOT SIMILAR TO 'source|file_key|row_num|uploaded_at|reuploaded|survives'), '')
    FROM records
),
split AS (
    SELECT *,
           to_json(cleaned) AS by_name,
           -- DuckDB maps letters one to one, whereas Unicode's upper case of ß is SS.
           upper(replace(coalesce(action, status), 'ß', 'SS')) AS word,
           regexp_extract("timestamp", '^(\d{4})-(\d\d?)-(\d\d?)(?:[Tt]|[[:space:]]+)[\d:]+$', ['y', 'm', 'd']) AS ymd,
           regexp_extract("timestamp", '^(\d{1,2})/(\d{1,2})/(\d{4})[[:space:]]+[\d:]+$', ['d', 'm', 'y']) AS dmy,
           regexp_extract("timestamp", '[Tt[:space:]]([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)$', ['h', 'm', 's']) AS hms
    FROM cleaned
),
parsed AS (
    SELECT *,
           if(ymd.y || dmy.y > '0000' AND hms.h <> '',
              try_strptime(concat_ws(' ', ymd.y || dmy.y, ymd.m || dmy.m, ymd.d || dmy.d, hms.h, hms.m, hms.s),
                           '%Y %m %d %H %M %S'),
              NULL) AS event_time,
           CASE WHEN word = 'ACCEPT' THEN 'ALLOW'
                WHEN word IN ('REJECT', 'DROP') THEN 'DENY'
                WHEN word IN ('AUTH_SUCCESS', 'AUTH_FAIL') THEN word[6:]
                ELSE word END AS outcome,
           len([field FOR field IN fields IF (by_name ->> field) IS NULL]) AS issues
    FROM split JOIN source_fields USING (source)
)
SELECT * EXCLUDE (by_name, word, ymd, dmy, hms) REPLACE (
           coalesce(strftime(event_time, '%Y-%m-%dT%H:%M:%S'), "timestamp") AS "timestamp",
           if(source = 'vpn', NULL, outcome) AS action,
           if(source = 'vpn', outcome, NULL) AS status
       ),
       event_time::DATE AS event_date,
       epoch(event_time)::BIGINT AS sec,
       source AS _source,
       issues > 0 AS _has_issues
FROM parsed

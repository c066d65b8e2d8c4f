-- One row per normalized record and field of its source.
-- uses: table_records AS records, normalized
SELECT source, file_key, row_num, uploaded_at, event_time, field, field_position::INTEGER AS field_position,
       by_name ->> field AS value
FROM (SELECT *, to_json(normalized) AS by_name,
             unnest(fields) AS field, generate_subscripts(fields, 1) AS field_position
      FROM normalized)

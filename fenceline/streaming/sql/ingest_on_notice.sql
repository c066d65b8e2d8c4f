-- uses: ingest_on_arrival, noticed_keys
FROM ingest_on_arrival SEMI JOIN noticed_keys USING (object_key)
